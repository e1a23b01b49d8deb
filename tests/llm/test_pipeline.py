"""The corpus pipeline's stages keep the columns they get and their decisions take effect."""

from corpus_pipeline import STAGES, run
from shelfwise.llm.texts import documents


def test_pipeline_over_small_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = documents(spark, base)
    out = run(spark, base)
    assert 0 < out.count() < docs.count()
    assert out.columns == ["doc_id", "ids", "decoded"]


def test_stages_take_empty_tables_and_clashing_names(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = documents(spark, base).selectExpr("*", "'a' score", "'b' n_lines", "'c' kept", "'d' spans", "'e' given")
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns
        assert stage(spark, docs.limit(0), base).count() == 0

"""Token counts and piece encoding agree with the tokenizers' own libraries, on odd texts too."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from shelfwise.llm.piece_encoding import MODEL_FILE, PieceEncoder, piece_digests, with_pieces
from shelfwise.llm.token_counts import TOKENIZER_FILE, with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox's tail, isn't it?", None, "", " ", "   leading  and   inner runs ", "\n\n", "a▁b ▁ c", "ΟΔΟΣ İstanbul",
    "日本語 и русский 🦙", "x\x00y\tz", "<|endoftext|> </s> <s>", "12345 67.89", "ab" * 5000, "é ́", "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, N_TOKENS string")


def test_token_counts(docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, TOKENIZER_FILE))
    path = os.path.join(FOLDER, TOKENIZER_FILE)
    got = {r.doc_id: r for r in with_token_counts(docs, path, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100)
    assert with_token_counts(docs.limit(0), path).count() == 0


def test_pieces_and_their_decoding(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, MODEL_FILE))
    encoded = with_pieces(docs, os.path.join(FOLDER, MODEL_FILE))
    for row in encoded.collect():
        ids = library.encode(TEXTS[row.doc_id] or "") + [library.eos_id()]
        assert (row.ids, row.decoded) == (ids, library.decode(ids))
    first = piece_digests(encoded).where(F.col("doc_id") == 2).first()
    assert first.n_tokens == 1
    assert with_pieces(docs.limit(0), os.path.join(FOLDER, MODEL_FILE)).count() == 0


def test_runs_of_spaces_before_words():
    path = os.path.join(FOLDER, MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    for n in range(1, 50):
        text = "▁" * n + "word"
        assert encoder.split(text) == library.encode(text[1:].replace("▁", " "), out_type=str)


def test_random_words_and_models_that_normalise():
    path = os.path.join(FOLDER, MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    encoder, chance = PieceEncoder(model), random.Random(9)
    for letters in ("ab", "etaoinshr", "thering'.,", "ñéя日本\t0"):
        for _ in range(300):
            text = "".join(chance.choices(letters, k=chance.randint(1, 60)))
            ids = np.frombuffer(encoder.encode_word(f"▁{text}"), np.int32).tolist()
            assert ids == library.encode(text)
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normaliser"):
        PieceEncoder(changed.SerializeToString())

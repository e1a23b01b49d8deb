"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states what one job returns, independently of the Spark
code: the tables are registered as views under their own names and the
query is run as it stands. The tests compare every job with its SQL.
They share the first steps below: counted deliveries, observations,
complete series and their movement.
"""

from __future__ import annotations

_COUNTED = """
counted AS (
    SELECT file_id, location_code, file_name, header, delivered_at,
           CAST(row_number() OVER (PARTITION BY location_code ORDER BY file_name) AS INTEGER) AS snapshot
    FROM (
        SELECT *, row_number() OVER (PARTITION BY location_code, file_name
                                     ORDER BY delivered_at DESC, file_id DESC) AS latest
        FROM snapshot_files
    ) WHERE latest = 1
)"""

_PARSED = """
parsed AS (
    SELECT r.*,
           CASE WHEN regexp_full_match(trim(quantity_available), '-?[0-9]+([.]0+)?')
                THEN TRY_CAST(regexp_extract(trim(quantity_available), '^(-?[0-9]+)', 1) AS BIGINT) END AS quantity,
           CASE WHEN regexp_full_match(trim(customer_price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(customer_price) AS DOUBLE) END AS price,
           CAST(try_strptime(date_created, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS observed_at
    FROM snapshot_rows r
)"""

_OBSERVATIONS = """
observations AS (
    SELECT location_code, file_name, snapshot, part_number, quantity, price, observed_at
    FROM (
        SELECT c.location_code, c.file_name, c.snapshot, p.part_number, p.quantity, p.price, p.observed_at,
               row_number() OVER (PARTITION BY c.location_code, c.file_name, p.part_number
                                  ORDER BY p.observed_at DESC NULLS LAST, p.quantity DESC NULLS LAST,
                                           p.price DESC NULLS LAST) AS pick
        FROM parsed p JOIN counted c USING (file_id)
        WHERE p.part_number IS NOT NULL
    ) WHERE pick = 1
)"""

_COMPLETE = """
n_snapshots AS (
    SELECT location_code, count(*) AS n_snap FROM counted GROUP BY 1
),
complete AS (
    SELECT o.* FROM (
        SELECT *, count(*) OVER (PARTITION BY location_code, part_number) AS present FROM observations
    ) o JOIN n_snapshots s USING (location_code)
    WHERE o.present = s.n_snap
)"""

_STEPS = """
steps AS (
    SELECT *, lag(quantity) OVER (PARTITION BY location_code, part_number ORDER BY snapshot) AS prev,
           first_value(quantity) OVER (PARTITION BY location_code, part_number ORDER BY snapshot
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_level,
           last_value(quantity) OVER (PARTITION BY location_code, part_number ORDER BY snapshot
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_level
    FROM complete
),
movement AS (
    SELECT location_code, part_number,
           CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS BIGINT) AS sale,
           CAST(sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) AS BIGINT) AS replenish,
           any_value(first_level) AS first_level, any_value(last_level) AS last_level,
           count(*) AS n
    FROM steps GROUP BY 1, 2
),
movement_pct AS (
    SELECT *, CASE WHEN first_level IS NULL THEN NULL
                   WHEN first_level + replenish = 0 THEN 0.0
                   ELSE round(CAST(sale AS DOUBLE) / (first_level + replenish) * 100, 2) END AS percentage_sale
    FROM movement
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = _with(_COUNTED, _PARSED, _OBSERVATIONS)
_COMPLETE_BASE = _with(_COUNTED, _PARSED, _OBSERVATIONS, _COMPLETE)
_MOVEMENT_BASE = _with(_COUNTED, _PARSED, _OBSERVATIONS, _COMPLETE, _STEPS)

SNAPSHOT_OBSERVATIONS_SQL = _BASE + "SELECT * FROM observations"

SNAPSHOT_MANIFEST_SQL = _with(_COUNTED) + """
SELECT c.location_code, c.snapshot, c.file_name, c.file_id, c.delivered_at, c.header,
       CAST(coalesce(r.row_count, 0) AS BIGINT) AS row_count
FROM counted c LEFT JOIN (SELECT file_id, count(*) AS row_count FROM snapshot_rows GROUP BY 1) r USING (file_id)
"""

SNAPSHOT_FILE_VALIDATION_SQL = _with(_PARSED) + """,
marked AS (
    SELECT *, row_number() OVER (PARTITION BY location_code, file_name
                                 ORDER BY delivered_at DESC, file_id DESC) > 1 AS superseded
    FROM snapshot_files
),
part_lines AS (
    SELECT file_id, part_number, count(*) AS lines, count(*) FILTER (WHERE quantity IS NULL) AS bad
    FROM parsed GROUP BY 1, 2
),
per_file AS (
    SELECT file_id, sum(lines) AS row_count, sum(bad) AS bad_quantity_rows,
           sum(CASE WHEN part_number IS NOT NULL AND lines > 1 THEN lines ELSE 0 END) AS repeated_part_rows
    FROM part_lines GROUP BY 1
)
SELECT m.file_id, m.location_code, m.file_name,
       CASE WHEN m.superseded THEN 'superseded'
            WHEN coalesce(p.row_count, 0) = 0 THEN 'empty'
            WHEN m.header <> 'PartNumber|Warehouse|CustomerPrice|QuantityAvailable|DateCreated' THEN 'header_mismatch'
            ELSE 'ok' END AS status,
       CAST(coalesce(p.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(p.bad_quantity_rows, 0) AS BIGINT) AS bad_quantity_rows,
       CAST(coalesce(p.repeated_part_rows, 0) AS BIGINT) AS repeated_part_rows
FROM marked m LEFT JOIN per_file p USING (file_id)
"""

QUARANTINE_BAD_ROWS_SQL = _with(_COUNTED, _PARSED) + """
SELECT * FROM (
    SELECT p.file_id, c.location_code, c.file_name, p.part_number, p.quantity_available, p.date_created,
           CASE WHEN p.part_number IS NULL THEN 'no_part'
                WHEN NOT regexp_full_match(p.part_number, '[A-Z0-9]{1,20}') THEN 'bad_part'
                WHEN p.quantity IS NULL THEN 'bad_quantity'
                WHEN p.observed_at IS NULL THEN 'bad_date' END AS reason
    FROM parsed p JOIN counted c USING (file_id)
) WHERE reason IS NOT NULL
"""

COMPLETE_PART_COUNTS_SQL = _BASE + """,
files AS (
    SELECT c.location_code, CAST(count(*) AS INTEGER) AS snapshots,
           CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM snapshot_rows r WHERE r.file_id = c.file_id))
                AS INTEGER) AS empty_files
    FROM counted c GROUP BY 1
),
parts AS (
    SELECT o.location_code, count(*) AS parts, count(*) FILTER (WHERE o.present = f.snapshots) AS complete_parts
    FROM (SELECT location_code, part_number, count(*) AS present FROM observations GROUP BY 1, 2) o
    JOIN files f USING (location_code) GROUP BY 1
)
SELECT l.location_code, CAST(coalesce(f.snapshots, 0) AS INTEGER) AS snapshots,
       CAST(coalesce(f.empty_files, 0) AS INTEGER) AS empty_files,
       CAST(coalesce(p.parts, 0) AS BIGINT) AS parts, CAST(coalesce(p.complete_parts, 0) AS BIGINT) AS complete_parts
FROM (SELECT DISTINCT location_code FROM snapshot_files) l
LEFT JOIN files f USING (location_code) LEFT JOIN parts p USING (location_code)
"""

LATE_DELIVERIES_SQL = _with(_COUNTED) + """
SELECT a.file_id, a.location_code, a.file_name, a.snapshot, a.delivered_at,
       CAST(count(*) AS INTEGER) AS later_snapshots
FROM counted a JOIN counted b
  ON a.location_code = b.location_code AND b.file_id < a.file_id AND b.snapshot > a.snapshot
GROUP BY 1, 2, 3, 4, 5
"""

REDELIVERY_CHANGES_SQL = _with(_PARSED) + """,
marked AS (
    SELECT *, row_number() OVER (PARTITION BY location_code, file_name
                                 ORDER BY delivered_at DESC, file_id DESC) AS pos,
           first_value(file_id) OVER (PARTITION BY location_code, file_name
                                      ORDER BY delivered_at DESC, file_id DESC) AS counted_file_id
    FROM snapshot_files
),
pairs AS (
    SELECT file_id AS superseded_file_id, counted_file_id AS file_id, location_code, file_name
    FROM marked WHERE pos > 1
),
parts AS (
    SELECT file_id, part_number, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, part_number
                                     ORDER BY observed_at DESC NULLS LAST, quantity DESC NULLS LAST,
                                              price DESC NULLS LAST) AS pick
        FROM parsed WHERE part_number IS NOT NULL
    ) WHERE pick = 1
),
old AS (SELECT p.superseded_file_id, q.part_number, q.quantity FROM pairs p JOIN parts q ON q.file_id = p.superseded_file_id),
new AS (SELECT p.superseded_file_id, q.part_number, q.quantity FROM pairs p JOIN parts q ON q.file_id = p.file_id),
both_sides AS (
    SELECT coalesce(o.superseded_file_id, n.superseded_file_id) AS superseded_file_id,
           coalesce(o.part_number, n.part_number) AS part_number,
           o.quantity AS old_quantity, n.quantity AS new_quantity,
           CASE WHEN o.part_number IS NULL THEN 'added'
                WHEN n.part_number IS NULL THEN 'removed'
                WHEN o.quantity IS DISTINCT FROM n.quantity THEN 'changed' END AS change_kind
    FROM old o FULL OUTER JOIN new n
      ON o.superseded_file_id = n.superseded_file_id AND o.part_number = n.part_number
)
SELECT b.superseded_file_id, p.file_id, p.location_code, p.file_name, b.part_number,
       b.old_quantity, b.new_quantity, b.change_kind
FROM both_sides b JOIN pairs p USING (superseded_file_id)
WHERE b.change_kind IS NOT NULL
"""

SNAPSHOT_SERIES_LOAD_SQL = _COMPLETE_BASE + """
SELECT location_code, part_number, CAST(count(*) AS INTEGER) AS n,
       list(snapshot ORDER BY snapshot) AS snapshots, list(price ORDER BY snapshot) AS prices,
       list(quantity ORDER BY snapshot) AS quantities, list(observed_at ORDER BY snapshot) AS observed_ats
FROM complete GROUP BY 1, 2
"""

MOVEMENT_SUMMARY_SQL = _MOVEMENT_BASE + """
SELECT location_code, part_number, sale, replenish, percentage_sale FROM movement_pct
"""

SALES_REPORT_EXPORT_SQL = _MOVEMENT_BASE + """
SELECT location_code, part_number AS PartNumber, sale AS Sale, replenish AS Replenish,
       percentage_sale AS PercentageSale
FROM movement_pct WHERE sale >= 1
"""

SALES_RANKING_SQL = _MOVEMENT_BASE + """
SELECT location_code, part_number,
       CAST(row_number() OVER (PARTITION BY location_code ORDER BY sale DESC, part_number) AS INTEGER) AS sale_rank,
       sale, replenish, percentage_sale
FROM movement_pct
"""

TOP_SELLERS_SQL = _MOVEMENT_BASE + """
SELECT location_code, sale_rank, part_number, sale FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY location_code ORDER BY sale DESC, part_number) AS INTEGER)
              AS sale_rank
    FROM movement_pct
) WHERE sale_rank <= 10
"""

TOP_SELLER_LEVELS_SQL = _MOVEMENT_BASE + """,
top AS (
    SELECT location_code, part_number, sale_rank FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY location_code ORDER BY sale DESC, part_number) AS INTEGER)
                  AS sale_rank
        FROM movement_pct
    ) WHERE sale_rank <= 10
)
SELECT c.location_code, c.part_number, t.sale_rank,
       CAST(row_number() OVER (PARTITION BY c.location_code, c.part_number ORDER BY c.snapshot) - 1 AS INTEGER) AS x,
       c.snapshot, c.quantity
FROM complete c JOIN top t USING (location_code, part_number)
"""

UNSOLD_PARTS_SQL = _MOVEMENT_BASE + """
SELECT location_code, part_number, replenish, last_level AS closing_quantity FROM movement_pct WHERE sale = 0
"""

SALES_BAND_SQL = _MOVEMENT_BASE + """
SELECT location_code, part_number, sale, replenish, percentage_sale FROM movement_pct WHERE sale > 10 AND sale < 50
"""

_VOLATILITY = """,
volatility AS (
    SELECT location_code, part_number, CAST(count(quantity) AS INTEGER) AS n_levels,
           CASE WHEN count(quantity) >= 2 THEN round(stddev_samp(quantity), 2) END AS stdev
    FROM complete GROUP BY 1, 2
)
"""

LEVEL_VOLATILITY_SQL = _COMPLETE_BASE + _VOLATILITY + "SELECT * FROM volatility"

VOLATILE_PARTS_SQL = _COMPLETE_BASE + _VOLATILITY + """
SELECT location_code, part_number, stdev FROM volatility WHERE stdev > 1.0
"""

VOLATILE_PART_COUNT_SQL = _COMPLETE_BASE + _VOLATILITY + """
SELECT location_code, count(*) AS series, count(*) FILTER (WHERE stdev > 0.5) AS volatile_series
FROM volatility GROUP BY 1
"""

LEVEL_DELTAS_SQL = _COMPLETE_BASE + """
SELECT location_code, part_number,
       CAST(row_number() OVER w - 1 AS INTEGER) AS x, snapshot, quantity,
       quantity - lag(quantity) OVER w AS delta
FROM complete WINDOW w AS (PARTITION BY location_code, part_number ORDER BY snapshot)
"""


def _movement_over(source: str, order: str, count_name: str) -> str:
    return f"""
SELECT location_code, part_number, CAST(count(*) AS INTEGER) AS {count_name},
       CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS BIGINT) AS sale,
       CAST(sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) AS BIGINT) AS replenish,
       CASE WHEN any_value(first_level) IS NULL THEN NULL
            WHEN any_value(first_level) + sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) = 0 THEN 0.0
            ELSE round(CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS DOUBLE)
                       / (any_value(first_level) + sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END))
                       * 100, 2) END AS percentage_sale
FROM (
    SELECT *, lag(quantity) OVER (PARTITION BY location_code, part_number ORDER BY {order}) AS prev,
           first_value(quantity) OVER (PARTITION BY location_code, part_number ORDER BY {order}
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_level
    FROM {source}
) GROUP BY 1, 2
"""


AVAILABLE_PARTS_MOVEMENT_SQL = _BASE + _movement_over("observations", "snapshot", "n_snapshots")

DATE_ORDERED_MOVEMENT_SQL = _BASE + _movement_over(
    "(SELECT * FROM observations WHERE observed_at IS NOT NULL)", "observed_at, file_name", "n_points"
)

_ROLLUP = """
    count(*) AS series, count(*) FILTER (WHERE sale >= 1) AS selling_series,
    CAST(sum(sale) AS BIGINT) AS total_sale, CAST(sum(replenish) AS BIGINT) AS total_replenish,
    CAST(coalesce(sum(CASE WHEN first_level IS NOT NULL THEN first_level + replenish END), 0) AS BIGINT)
        AS total_available
"""


def _sell_through(total_sale: str, total_available: str) -> str:
    return (
        f"CASE WHEN {total_available} = 0 THEN 0.0 "
        f"ELSE round(CAST({total_sale} AS DOUBLE) / {total_available} * 100, 2) END"
    )


LOCATION_SELL_THROUGH_SUMMARY_SQL = _MOVEMENT_BASE + f"""
SELECT location_code, series, selling_series, total_sale, total_replenish, total_available,
       {_sell_through('total_sale', 'total_available')} AS sell_through
FROM (SELECT location_code, {_ROLLUP} FROM movement_pct GROUP BY 1)
"""

REGION_SELL_THROUGH_SUMMARY_SQL = _MOVEMENT_BASE + f""",
per_location AS (SELECT location_code, {_ROLLUP} FROM movement_pct GROUP BY 1)
SELECT region_code, count(*) AS locations_count, CAST(sum(series) AS BIGINT) AS series,
       CAST(sum(total_sale) AS BIGINT) AS total_sale, CAST(sum(total_replenish) AS BIGINT) AS total_replenish,
       CAST(sum(total_available) AS BIGINT) AS total_available,
       {_sell_through('sum(total_sale)', 'sum(total_available)')} AS sell_through
FROM per_location p LEFT JOIN locations l USING (location_code)
GROUP BY 1
"""

PART_NETWORK_MOVEMENT_SQL = _MOVEMENT_BASE + f"""
SELECT part_number, series AS locations, total_sale, total_replenish, total_available,
       {_sell_through('total_sale', 'total_available')} AS sell_through
FROM (SELECT part_number, {_ROLLUP} FROM movement_pct GROUP BY 1)
"""

NETWORK_TOP_SELLERS_SQL = _MOVEMENT_BASE + f"""
SELECT sale_rank, part_number, locations, total_sale FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY total_sale DESC, part_number) AS INTEGER) AS sale_rank
    FROM (SELECT part_number, series AS locations, total_sale FROM (
              SELECT part_number, {_ROLLUP} FROM movement_pct GROUP BY 1))
) WHERE sale_rank <= 10
"""

PART_LOOKUP_SQL = _COMPLETE_BASE + """
SELECT r.request_id, c.location_code, c.part_number,
       CAST(row_number() OVER (PARTITION BY r.request_id, c.location_code, c.part_number ORDER BY c.snapshot) - 1
            AS INTEGER) AS x,
       c.snapshot, c.quantity, c.price
FROM analysis_requests r JOIN complete c
  ON c.part_number = r.part_number AND (r.location_code IS NULL OR c.location_code = r.location_code)
"""

SERIES_UNPACK_SQL = """
WITH distinct_rows AS (SELECT DISTINCT location_code, part_number, prices, quantities, dates FROM series_archive)
SELECT location_code, part_number, CAST(pos - 1 AS INTEGER) AS pos,
       prices[pos] AS price, quantities[pos] AS quantity, dates[pos] AS date_text
FROM distinct_rows,
     range(1, greatest(len(prices), len(quantities), len(dates)) + 1) t(pos)
"""

ARCHIVE_VALIDATION_SQL = """
WITH grouped AS (
    SELECT location_code, part_number, prices, quantities, dates, CAST(count(*) AS INTEGER) AS copies
    FROM series_archive GROUP BY ALL
)
SELECT location_code, part_number, copies,
       CAST(len(quantities) AS INTEGER) AS n_quantities, CAST(len(prices) AS INTEGER) AS n_prices,
       CAST(len(dates) AS INTEGER) AS n_dates,
       CAST(len(list_filter(quantities, lambda v: v IS NULL)) AS INTEGER) AS null_quantities,
       CAST(len(list_filter(prices, lambda v: v IS NULL)) AS INTEGER) AS null_prices,
       count(*) OVER (PARTITION BY location_code, part_number) > 1 AS shared_key,
       CASE WHEN len(quantities) <> len(prices) OR len(prices) <> len(dates) THEN 'length_mismatch'
            WHEN len(list_filter(quantities, lambda v: v IS NULL)) > 0 OR len(list_filter(prices, lambda v: v IS NULL)) > 0
                 OR len(list_filter(dates, lambda v: v IS NULL)) > 0 THEN 'null_values'
            ELSE 'ok' END AS status
FROM grouped
"""

_YEARLY_UNITS = """
WITH view AS (
    SELECT l_partkey AS key, CAST(year(l_shipdate) AS INTEGER) AS snapshot,
           CAST(trunc(sum(l_quantity)) AS BIGINT) AS quantity,
           max(l_extendedprice) AS price, max(l_shipdate) AS observed_at
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY 1, 2
),"""

_YEARLY_LINES = """
WITH view AS (
    SELECT l_partkey AS key, CAST(year(l_shipdate) AS INTEGER) AS snapshot, count(*) AS quantity
    FROM lineitem WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY 1, 2
),"""

_YEARLY_COMPLETE = """
complete AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY key) AS present FROM view)
    WHERE present = (SELECT count(DISTINCT snapshot) FROM view)
),
steps AS (
    SELECT *, lag(quantity) OVER (PARTITION BY key ORDER BY snapshot) AS prev,
           first_value(quantity) OVER (PARTITION BY key ORDER BY snapshot
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_level
    FROM complete
),
movement AS (
    SELECT key,
           CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS BIGINT) AS sale,
           CAST(sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) AS BIGINT) AS replenish,
           any_value(first_level) AS first_level,
           CASE WHEN count(quantity) >= 2 THEN round(stddev_samp(quantity), 2) END AS stdev
    FROM steps GROUP BY 1
),
movement_pct AS (
    SELECT *, CASE WHEN first_level IS NULL THEN NULL WHEN first_level + replenish = 0 THEN 0.0
                   ELSE round(CAST(sale AS DOUBLE) / (first_level + replenish) * 100, 2) END AS percentage_sale
    FROM movement
)
"""

LINEITEM_YEARLY_SALES_REPORT_SQL = _YEARLY_UNITS + _YEARLY_COMPLETE + """
SELECT key AS PartNumber, sale AS Sale, replenish AS Replenish, percentage_sale AS PercentageSale
FROM movement_pct WHERE sale >= 1
"""

LINEITEM_TOP_SELLERS_SQL = _YEARLY_UNITS + _YEARLY_COMPLETE + """
SELECT sale_rank, part_key, sale FROM (
    SELECT CAST(row_number() OVER (ORDER BY sale DESC, key) AS INTEGER) AS sale_rank, key AS part_key, sale
    FROM movement_pct
) WHERE sale_rank <= 10
"""

LINEITEM_YEARLY_SERIES_SQL = _YEARLY_UNITS + _YEARLY_COMPLETE + """
SELECT key AS part_key, CAST(count(*) AS INTEGER) AS n, list(snapshot ORDER BY snapshot) AS years,
       list(quantity ORDER BY snapshot) AS quantities, list(price ORDER BY snapshot) AS prices,
       list(observed_at ORDER BY snapshot) AS observed_ats
FROM complete GROUP BY 1
"""

LINEITEM_YEARLY_BAND_SQL = _YEARLY_LINES + _YEARLY_COMPLETE + """
SELECT key AS part_key, sale, replenish, percentage_sale FROM movement_pct WHERE sale > 10 AND sale < 50
"""

LINEITEM_YEARLY_VOLATILITY_SQL = _YEARLY_LINES + _YEARLY_COMPLETE + """
SELECT key AS part_key, stdev FROM movement_pct
"""

LINEITEM_YEARLY_VOLATILE_SQL = _YEARLY_LINES + _YEARLY_COMPLETE + """
SELECT key AS part_key, stdev FROM movement_pct WHERE stdev > 1.0
"""

LINEITEM_VOLATILE_COUNT_SQL = _YEARLY_LINES + _YEARLY_COMPLETE + """
SELECT count(*) AS series, count(*) FILTER (WHERE stdev > 0.5) AS volatile_series FROM movement_pct
"""

EVENTS_DAILY_MOVEMENT_SQL = """
WITH view AS (
    SELECT user_id AS key, CAST(ts AS DATE) AS snapshot, CAST(sum(floor(value)) AS BIGINT) AS quantity
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
steps AS (
    SELECT *, lag(quantity) OVER (PARTITION BY key ORDER BY snapshot) AS prev,
           first_value(quantity) OVER (PARTITION BY key ORDER BY snapshot
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_level
    FROM view
)
SELECT key AS user_key, CAST(count(*) AS INTEGER) AS n,
       CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS BIGINT) AS sale,
       CAST(sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) AS BIGINT) AS replenish,
       CASE WHEN any_value(first_level) IS NULL THEN NULL
            WHEN any_value(first_level) + sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END) = 0
            THEN 0.0
            ELSE round(CAST(sum(CASE WHEN prev - quantity > 0 THEN prev - quantity ELSE 0 END) AS DOUBLE)
                       / (any_value(first_level) + sum(CASE WHEN quantity - prev > 0 THEN quantity - prev ELSE 0 END))
                       * 100, 2) END AS percentage_sale
FROM steps GROUP BY 1
"""

# Job name -> reference SQL, for the tests and the command line.
REFERENCE_SQL = {
    "snapshot_series_load": SNAPSHOT_SERIES_LOAD_SQL,
    "movement_summary": MOVEMENT_SUMMARY_SQL,
    "sales_report_export": SALES_REPORT_EXPORT_SQL,
    "sales_ranking": SALES_RANKING_SQL,
    "top_sellers": TOP_SELLERS_SQL,
    "top_seller_levels": TOP_SELLER_LEVELS_SQL,
    "unsold_parts": UNSOLD_PARTS_SQL,
    "sales_band": SALES_BAND_SQL,
    "level_volatility": LEVEL_VOLATILITY_SQL,
    "volatile_parts": VOLATILE_PARTS_SQL,
    "volatile_part_count": VOLATILE_PART_COUNT_SQL,
    "level_deltas": LEVEL_DELTAS_SQL,
    "available_parts_movement": AVAILABLE_PARTS_MOVEMENT_SQL,
    "date_ordered_movement": DATE_ORDERED_MOVEMENT_SQL,
    "location_sell_through_summary": LOCATION_SELL_THROUGH_SUMMARY_SQL,
    "region_sell_through_summary": REGION_SELL_THROUGH_SUMMARY_SQL,
    "part_network_movement": PART_NETWORK_MOVEMENT_SQL,
    "network_top_sellers": NETWORK_TOP_SELLERS_SQL,
    "part_lookup": PART_LOOKUP_SQL,
    "series_unpack": SERIES_UNPACK_SQL,
    "archive_validation": ARCHIVE_VALIDATION_SQL,
    "lineitem_yearly_sales_report": LINEITEM_YEARLY_SALES_REPORT_SQL,
    "lineitem_top_sellers": LINEITEM_TOP_SELLERS_SQL,
    "lineitem_yearly_series": LINEITEM_YEARLY_SERIES_SQL,
    "lineitem_yearly_band": LINEITEM_YEARLY_BAND_SQL,
    "lineitem_yearly_volatility": LINEITEM_YEARLY_VOLATILITY_SQL,
    "lineitem_yearly_volatile": LINEITEM_YEARLY_VOLATILE_SQL,
    "lineitem_volatile_count": LINEITEM_VOLATILE_COUNT_SQL,
    "events_daily_movement": EVENTS_DAILY_MOVEMENT_SQL,
}

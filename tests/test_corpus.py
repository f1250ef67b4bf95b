"""Extraction on bulletins rendered from ``orders``, against answers computed from the order columns.

The bulletins are made up for the test: each order becomes a bulletin whose lines carry
the order's key, date, price and priority in known places, and DuckDB derives the
expected fields from the same columns with plain arithmetic, without any pattern.
"""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.operators.extract import extract_postings
from tests.compare import duck, norm

WORDS = ["Two", "Three", "Ten", "five", "six"]


def _money(x: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(x, 0))


def render(orders):
    k = F.col("o_orderkey")
    d = F.to_date("o_orderdate")
    s = F.lit(30000) + F.floor(F.col("o_totalprice") / 10)
    w = F.element_at(F.array(*[F.lit(x) for x in WORDS]), (F.floor(k / 5) % 5 + 1).cast("int"))
    lines = [
        F.concat(F.lit("RECORDS ANALYST "), k.cast("string")),
        F.when(k % 11 != 0, F.concat(F.lit("Class Code: "), F.lpad((k % 10000).cast("string"), 4, "0"))),
        F.when(k % 13 != 0, F.concat(F.lit("Open Date: "), F.date_format(d, "MM-dd-yy"))),
        F.when(k % 5 == 1, F.concat(_money(s), F.lit(" to "), _money(s + 15000), F.lit(" and "), _money(s + 20000), F.lit(" to "), _money(s + 45000)))
        .when(k % 5 > 1, F.concat(_money(s), F.lit(" to "), _money(s + 15000))),
        F.when(k % 7 != 0, F.concat(F.lit("NOTES: Priority "), F.col("o_orderpriority"), F.lit("."))),
        F.lit("DUTIES"),
        F.concat(F.lit("Keeps the files of customer "), F.col("o_custkey").cast("string"), F.lit(".")),
        F.lit("REQUIREMENTS/MINIMUM QUALIFICATIONS"),
        F.concat(w, F.lit(" years of full-time office work.")),
        F.when(k % 3 == 0, F.lit("A four-year college degree.")).when(k % 3 == 1, F.lit("A high school diploma.")),
        F.lit("PROCESS NOTES"),
        F.when(k % 17 < 10, F.lit("JOB TYPE FULL-TIME")).when(k % 17 < 15, F.lit("JOB TYPE PART-TIME")),
        F.when(k % 19 < 12, F.lit("Applications will only be accepted online.")),
        F.when(k % 23 != 0, F.concat(F.lit("Apply by "), F.upper(F.date_format(F.date_add(d, 14), "MMMM d, yyyy")), F.lit("."))),
        F.when(k % 29 != 0, F.lit("Essay . . . 40% Interview . . . 60%")),
        F.lit("A $2,500 moving allowance applies."),
    ]
    lf, crlf = F.concat_ws("\n", *lines), F.concat_ws("\r\n", *lines)
    return orders.select(k.alias("k"), F.when(k % 2 == 0, lf).otherwise(crlf).alias("value"))


ANSWERS_SQL = """
SELECT o_orderkey AS k,
  'RECORDS ANALYST ' || o_orderkey AS file_name,
  'RECORDS ANALYST ' || o_orderkey AS position,
  CASE WHEN o_orderkey % 11 <> 0 THEN lpad(CAST(o_orderkey % 10000 AS VARCHAR), 4, '0') END AS classcode,
  CASE WHEN o_orderkey % 5 >= 1 THEN 30000 + floor(o_totalprice / 10) END AS salary_start,
  CASE WHEN o_orderkey % 5 = 1 THEN 30000 + floor(o_totalprice / 10) + 45000
       WHEN o_orderkey % 5 > 1 THEN 30000 + floor(o_totalprice / 10) + 15000 END AS salary_end,
  CASE WHEN o_orderkey % 13 <> 0 THEN CAST(o_orderdate AS DATE) END AS start_date,
  CASE WHEN o_orderkey % 23 <> 0 THEN CAST(o_orderdate AS DATE) + 14 END AS end_date,
  ['Two', 'Three', 'Ten', 'five', 'six'][CAST(floor(o_orderkey / 5) % 5 AS INT) + 1] || ' years of full-time office work.'
    || CASE WHEN o_orderkey % 3 = 0 THEN ' A four-year college degree.'
            WHEN o_orderkey % 3 = 1 THEN ' A high school diploma.' ELSE '' END AS req,
  CASE WHEN o_orderkey % 7 <> 0 THEN 'Priority ' || o_orderpriority || '.' END AS notes,
  'Keeps the files of customer ' || o_custkey || '.' AS duties,
  CASE WHEN o_orderkey % 29 <> 0 THEN 'Essay, Interview' END AS selection,
  nullif(['Two', 'Three', 'Ten', 'five', 'six'][CAST(floor(o_orderkey / 5) % 5 AS INT) + 1], 'six') AS experience_length,
  CASE WHEN o_orderkey % 17 < 10 THEN 'Full-time' WHEN o_orderkey % 17 < 15 THEN 'Part-time' END AS job_type,
  CASE WHEN o_orderkey % 3 = 0 THEN 'four' END AS education_length,
  CASE WHEN o_orderkey % 3 = 0 THEN 'college' WHEN o_orderkey % 3 = 1 THEN 'high school' END AS school_type,
  CASE WHEN o_orderkey % 19 < 12 THEN 'Online' ELSE 'Mail or In Person' END AS application_location
FROM read_parquet('{orders}')
"""


def test_rendered_bulletins_give_known_fields(spark, data_dir):
    where = os.path.join(data_dir, "sf0.01")
    orders = spark.read.parquet(f"{where}/orders.parquet")
    got = extract_postings(render(orders)).collect()
    con = duck(where)
    cur = con.execute(ANSWERS_SQL.format(orders=f"{where}/orders.parquet"))
    names = [c[0] for c in cur.description]
    want = {r[0]: dict(zip(names, r)) for r in cur.fetchall()}
    assert len(got) == len(want) > 0
    bad = []
    for row in got:
        exp = want[row["k"]]
        for field, value in exp.items():
            if field != "k" and norm(row[field]) != norm(value):
                bad.append((row["k"], field, row[field], value))
    assert not bad, bad[:5]

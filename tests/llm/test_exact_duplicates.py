import duckdb
import pytest

from candlestack.llm import exact_duplicates as ed
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_reference_sql(spark, scale):
    folder = data_dir(scale)
    db = duckdb.connect()
    db.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    assert sorted(map(tuple, ed.document_copies(spark, folder).collect())) == sorted(db.execute(ed.EXACT_DUPLICATES_SQL).fetchall())


def test_odd_rows(spark):
    rows = [(3, None), (2, ""), (5, "a  b"), (4, "a\n\tb"), (4, "a b"), (None, "a b"), (None, "z"), (None, "z"), (6, " "), (7, "A b"), (8, "x" * 100_000), (9, "x" * 99_999 + "y")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id bigint, text string, text_sha256 string")
    out = ed.marked_duplicates(docs).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.text_sha256, []).append(r)
    assert sorted((r[0].keep_id or 0, r[0].group_size) for r in groups.values()) == [(0, 2), (2, 2), (4, 4), (6, 1), (7, 1), (8, 1), (9, 1)]
    assert all(sum(r.stays for r in g) == 1 for g in groups.values())
    assert ed.marked_duplicates(docs.limit(0)).count() == 0

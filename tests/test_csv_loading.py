"""Loading bar files from raw CSV text and from CSV files, and merging the
arrivals into the current bars, checked against a plain-Python parser."""

import csv
import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest
from hypothesis import strategies as st

from candlestack import jobs
from candlestack.sources.csv_files import load_bars_csv
from candlestack.sources.tables import CSV_LINES_SCHEMA
from tests.conftest import data_dir
from tests.frames import diff_rows, duck, rows_of_spark

EXPECTED = ["date", "high", "low", "open", "close", "volume", "adj close", "company_name"]
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
OUT = ["file_name", "line_no", "received_at", "company_name", "date", "open", "high", "low", "close",
       "volume", "adj_close"]


def _cell_date(text):
    if text is None or not DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _cell_number(text):
    return float(text) if text is not None and NUMBER.match(text) else None


def parse_lines(rows):
    """Plain-Python loader: rows are (file_name, line_no, line, received_at)."""
    files = {}
    for f, n, line, at in rows:
        files.setdefault(f, []).append((n, line, at))
    out = []
    for f, lines in files.items():
        lines.sort()
        header = [ln for n, ln, _ in lines if n == 1]
        if not header:
            continue
        head = header[0][:-1] if header[0].endswith("\r") else header[0]
        if [c.strip().lower() for c in head.split(",")] != EXPECTED:
            continue
        for n, line, at in lines:
            if n == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            cells = next(csv.reader([text]))
            cells = [c if c != "" else None for c in cells] + [None] * 8
            out.append({
                "file_name": f, "line_no": n, "received_at": at, "company_name": cells[7],
                "date": _cell_date(cells[0]), "high": _cell_number(cells[1]), "low": _cell_number(cells[2]),
                "open": _cell_number(cells[3]), "close": _cell_number(cells[4]),
                "volume": _cell_number(cells[5]), "adj_close": _cell_number(cells[6]),
            })
    return OUT, out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loader_matches_plain_python_parser(spark, scale):
    tables_dir = data_dir(scale)
    con = duck(tables_dir)
    raw = con.sql("SELECT file_name, line_no, line, received_at FROM csv_lines").fetchall()
    want = parse_lines(raw)
    got = rows_of_spark(jobs.load_bar_files(spark, tables_dir))
    problems = diff_rows(got, want, ["file_name", "line_no"], rel=1e-12)
    assert not problems, "\n".join(problems)


def test_csv_files_round_trip_and_wrong_header(spark):
    scratch = tempfile.mkdtemp(prefix="csv-test-")
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    # Made-up company files in the expected layout.
    rows_a = [("2024-01-02", 11.0, 9.0, 10.0, 10.5, 100.0, 10.4, "ACME"),
              ("2024-01-03", 12.0, 10.0, 10.5, 11.5, 200.0, 11.4, "ACME")]
    rows_b = [("2024-01-02 00:00:00", 21.0, 19.0, 20.0, 20.5, 50.0, 20.5, "BOLT, LTD."),
              ("2024-01-03", 22.0, 20.0, 20.5, None, 60.0, 21.0, "BOLT, LTD.")]
    for name, rows in [("ACME.csv", rows_a), ("BOLT.csv", rows_b)]:
        with open(os.path.join(good, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["Date", "High", "Low", "Open", "Close", "Volume", "Adj Close", "company_name"])
            w.writerows(rows)
    got = load_bars_csv(spark, [os.path.join(good, "ACME.csv"), os.path.join(good, "BOLT.csv")]).collect()
    assert len(got) == 4
    by = {(r.company_name, r.date): r for r in got}
    assert by[("ACME", dt.date(2024, 1, 3))].close == 11.5
    assert by[("BOLT, LTD.", dt.date(2024, 1, 2))].high == 21.0
    assert by[("BOLT, LTD.", dt.date(2024, 1, 3))].close is None
    assert all(r.file_name.endswith(".csv") for r in got)
    wrong = os.path.join(scratch, "wrong.csv")
    with open(wrong, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume", "company_name"])
        w.writerow(["2024-01-02", 10.0, 11.0, 9.0, 10.5, 10.5, 100.0, "ACME"])
    with pytest.raises(Exception):
        load_bars_csv(spark, wrong).collect()


def test_merge_matches_plain_python_upsert(spark):
    tables_dir = data_dir("odd")
    con = duck(tables_dir)
    from candlestack.operators.curate import CURRENT_BARS_SQL

    old = con.sql(CURRENT_BARS_SQL).df()
    old = old.rename(columns={"loaded_at": "version_at"})
    raw = con.sql("SELECT file_name, line_no, line, received_at FROM csv_lines").fetchall()
    new = pd.DataFrame(parse_lines(raw)[1])
    new = new[new.date.notna() & new.company_name.notna()].rename(columns={"received_at": "version_at"})
    old["date"] = pd.to_datetime(old["date"]).dt.date
    both = pd.concat([old[new.columns.intersection(old.columns)], new[old.columns.intersection(new.columns)]])
    both = both.sort_values(["version_at", "file_name", "line_no"], kind="mergesort")
    kept = both.drop_duplicates(["company_name", "date"], keep="last")
    cols = ["company_name", "date", "open", "high", "low", "close", "volume", "adj_close", "file_name", "version_at"]
    want = (cols, [{c: (None if pd.isna(r[c]) else r[c]) for c in cols} for _, r in kept.iterrows()])
    want = (cols, [{**r, "version_at": pd.Timestamp(r["version_at"]).to_pydatetime()} for r in want[1]])
    got = rows_of_spark(jobs.merge_new_files(spark, tables_dir))
    problems = diff_rows(got, want, ["company_name", "date"])
    assert not problems, "\n".join(problems)
    again = rows_of_spark(jobs.merge_new_files(spark, tables_dir))
    assert not diff_rows(got, again, ["company_name", "date"])


# Generated arrivals: made-up files mixing clean and malformed cells.
_name = st.text(alphabet=st.sampled_from(list("ABCXYZ ,.&éü東京'") + ['"']), min_size=1, max_size=12)
_number = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: f"{x:.4f}"),
    st.integers(min_value=0, max_value=10**7).map(str),
    st.sampled_from(["", "null", "NaN", "n/a", '"1,200"', "-5", "1e5", ".5", "5.", " 7", "+3"]),
)
_date = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: f"{d} 00:00:00"),
    st.sampled_from(["2024-13-02", "2024-02-30", "", "20240102", "2024-1-2"]),
)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if any(ch in name for ch in ',"') else name


_line = st.tuples(_date, st.lists(_number, min_size=6, max_size=6), _name, st.integers(min_value=1, max_value=8),
                  st.booleans())

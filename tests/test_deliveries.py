"""Tests for reading external CSV files in splits. The corrupted lines are synthetic."""

import csv
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join
from farmgate.plans.load import run_load
from farmgate.session import overridden
from farmgate.sources.delivered_csv import DeliveredCsv, DeliveryRefused
from tests.build import write_files
from tests.compare import assert_rows, texts

HEADER = "produto,regiao,data_referencia,preco"
CSV_FRAGMENTS = ['"', '"', ",", "\n", "\n", "\r\n", "\r", " ", "a", "ç", "\\", "\u2028"]


def override_split_size(spark, n_bytes):
    return overridden(spark, "spark.sql.files.maxPartitionBytes", str(n_bytes))


def make_valid_lines(n_lines):
    return [f"soja,VILA {i} - MT,2024-01-15,{i}.50" for i in range(n_lines)]


def to_csv_text(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def random_rows(rng, n_rows, n_columns):
    def make_field():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 4)))

    return [[make_field() for _ in range(n_columns)] for _ in range(n_rows)]


def parse_records_sequentially(content, n_columns):
    """Scan the lines sequentially and return (line_number, text) for each record."""
    lines, records, pos = content.split("\n"), [], 0
    while pos < len(lines):
        ends = (
            n
            for n in range(pos, len(lines))
            if "".join(lines[pos : n + 1]).count('"') % 2 == 0
        )
        span = lines[pos : next(ends, pos) + 1]
        fields = re.sub('"[^"]*"', "Q", "\n".join(span).removesuffix("\r")).split(",")
        has_all_fields = [line.count(",") == n_columns - 1 for line in span]
        is_valid = len(fields) == n_columns and all(
            re.fullmatch("Q+|[^Q]*", f) for f in fields
        )
        if not is_valid or (
            has_all_fields[0] and has_all_fields[-1] and any(has_all_fields[1:-1])
        ):
            span = span[:1]
        records.append((pos + 1, "\n".join(span).removesuffix("\r")))
        pos += len(span)
    return [record for record in records if record[1]]


def test_stray_quote_characters_do_not_merge_valid_lines(spark, tmp_path):
    malformed = ['soja,"A,2024-01-15,1', 'soja,B",2024-01-15,2']
    multiline = 'soja,"C\nD",2024-01-15,3'
    lines = [
        HEADER,
        malformed[0],
        *make_valid_lines(3),
        malformed[1],
        malformed[0],
        multiline,
    ]
    write_files(str(tmp_path), {"[1].csv": "\n".join(lines)})
    regions_df = DeliveredCsv(spark, str(tmp_path / "[1].csv")).read().select("region")
    assert_rows(regions_df, zip(['B"', "C\nD", *(f"VILA {n} - MT" for n in range(3))]))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "1.csv": f"\ufeff{HEADER}\r\nsoja,A - MT,2024-01-15,1\r\n",
        "2.csv": 'regiao,produto,"uma\nnota",preco,ref_date,unit\nB - GO,milho,,2,2024-1-6,kg',
    }
    write_files(str(tmp_path), files)
    assert texts(DeliveredCsv(spark, str(tmp_path)).read()) == [
        ("milho", "B - GO", "2024-01-06", "2.00", "kg", None),
        ("soja", "A - MT", "2024-01-15", "1.00", "saca", None),
    ]
    write_files(str(tmp_path), {"3.csv": "produto,preco\nsoja,1"})
    with pytest.raises(DeliveryRefused, match="no column for ref_date$"):
        DeliveredCsv(spark, str(tmp_path)).read()


def test_violations_are_reported_with_cr_line_endings(spark, tmp_path):
    cases = {
        "soja,2024,1,": "ref_date_unreadable",
        "soja,2024-01-05 junk,1,": "ref_date_unreadable",
        "soja,45321,1,": "ref_date_unreadable",
        "soja,2024-02-30,1,": "ref_date_unreadable",
        "soja,2024-01-05,n/d,": "price_unreadable",
        "soja,2024-01-05,1,2024": "collected_at_unreadable",
        "soja,2024-01-05,1,,": "wrong_number_of_fields",
        '"so"ja,2024-01-05,1,': "broken_quotes",
        "café,2024-01-05,1,": "not_utf8",
        "soja, 2024-01-05 ,1,2024-01-06 08:30": "",
    }
    content = "\r".join(["produto,data_referencia,preco,data_coleta", *cases])
    Path(tmp_path, "a.csv").write_bytes(content.encode("latin-1"))
    lines_df = DeliveredCsv(spark, str(tmp_path)).lines()
    violations_df = lines_df.select("line_number", array_join("violations", " "))
    assert_rows(violations_df, enumerate(cases.values(), 2))

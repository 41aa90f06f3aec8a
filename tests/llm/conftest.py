"""Shared corpus fixtures: the sf0.001 tables plus edge-case rows and conflicting columns."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.build import arrow_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_words,
    prose,
)


@pytest.fixture(scope="session")
def corpus_dir(spark, data_root, tmp_path_factory) -> str:
    def read_source_table(name: str) -> pa.Table:
        return pq.read_table(data_root / "sf0.001" / f"{name}.parquet")

    benchmark_text = read_source_table("benchmark")["text"][0].as_py()
    long_text = prose(1, 30_000)
    boilerplate = "A Notice That Stands Under Very Many Of These Documents"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, range(0, 30_000, 150)),
        f"É {benchmark_text.title()}!",
        f"{prose(2, 2000)} {benchmark_text}",
        *(
            f"{prose(n, 60)}\n{boilerplate}\n \t{boilerplate.upper()}\r\n"
            for n in range(10, 17)
        ),
    ]
    edge_case_rows = {
        "documents": arrow_table(
            DOCUMENT_SCHEMA,
            [
                (n**5, text, None, (None, "ñ", "")[n % 3])
                for n, text in enumerate(texts, 9)
            ],
        ),
        "labels": arrow_table(
            "doc_id bigint, quality int, toxic int", [(9**5,), (-1, 1, 0)]
        ),
        "benchmark": arrow_table(
            "item_id bigint, text string",
            [(900, None), (901, "?!"), (902, "Again, again"), (1000, benchmark_text)],
        ),
        "pages": arrow_table(
            "page_id bigint, url string, html string", [(-1,), (-2, "", "")]
        ),
        "conversations": arrow_table(
            "conv_id bigint, turn bigint, role string, text string",
            [(-1,), (-1,), (-1, 0, "user")],
        ),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        table = pa.concat_tables([read_source_table(name).cast(rows.schema), rows])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def table(corpus_dir):
    """Return a function that reads selected columns of a corpus table as tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        corpus_table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        return list(zip(*(corpus_table[column].to_pylist() for column in columns)))

    return read_rows


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "benchmark", "pages", "conversations"):
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)

"""Tests that unknown raw fields are preserved through cleaning and in both snapshot formats."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map

from farmgate import schemas
from farmgate.operators.cleaning import clean_quotes
from farmgate.plans.load import run_load
from tests.build import frame, quotes
from tests.compare import texts

# Maps the JSON members that follow each record's price to the expected extra fields.
JSON_MEMBER_CASES = {
    '"volume": 1200.50': {"volume": Decimal("1200.5")},
    '"volume": "n/d", "Volume": [], "volume ": ""': {
        "volume": "n/d",
        "Volume": [],
        "volume ": "",
    },
    '"nota": 1, "nota": "última", "a": 1, "a": null, "b": null': {"nota": "última"},
    r'"a.b`\"produto": "x\"\n,\\ ç", "": true': {'a.b`"produto': 'x"\n,\\ ç', "": True},
    '"Preco": "1", "_end": "null", "extra": "{}"': {
        "Preco": "1",
        "_end": "null",
        "extra": "{}",
    },
    '"lote": {"n": 1, "n": [2, null], "m": null}': {
        "lote": {"n": [2, None], "m": None}
    },
    f'"big": {"9" * 38}, "long": 2.5{"0" * 1200}': {
        "big": 10**38 - 1,
        "long": Decimal("2.5"),
    },
    r'"unidade": "kg"': {},
}
JSON_TYPE_NAMES = {str: "string", bool: "boolean", list: "array", dict: "object"}


def test_cleaning_preserves_extra_columns_of_any_name_and_type(spark):
    rows = [(name, 0, "soja", "A", "1/2024", 1.0) for name in "ba"]
    extra_columns = {
        "lot.no": col("file_name"),
        "first": create_map("file_name", "pos"),
    }
    cleaned_df = clean_quotes(
        frame(spark, schemas.RAW_RECORD, rows).withColumns(extra_columns)
    )
    assert cleaned_df.columns[-3:] == ["lot.no", "first", "n_records"]
    assert [row[-3:] for row in cleaned_df.collect()] == [("a", {"a": 0}, 2)]

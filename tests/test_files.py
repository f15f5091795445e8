"""Tests for CSV and JSON ingestion. All files, including the malformed ones, are synthetic."""

import csv
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from entreposto.plans import ingest
from entreposto.sources.columns import Field
from entreposto.sources.delimited import parse_csv
from entreposto.sources.documents import read_review_arrays, read_review_lines
from entreposto.sources.files import read_lines
from entreposto.warehouse.model import PRODUCTS
from entreposto.warehouse.quarantine import QUARANTINE
from tests.support import configured, sort_rows, rows

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture
def deliver(tmp_path):
    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "in box" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode())
        return str(tmp_path / "in box")

    return write_files


def test_csv_round_trip_across_splits_and_layouts(spark, tmp_path):
    rng, expected = random.Random(1), []
    for name, delimiter, headers in [
        ("a.csv", ";", ["Ã B", "c"]),
        ("b.csv", ",", ["C.", "a-b"]),
    ]:
        values = [
            "".join(rng.choices('é,; "\\', k=rng.randrange(6))) for _ in range(1000)
        ]
        records = list(zip(values[::2], values[1::2]))
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, delimiter=delimiter).writerows([headers, *records])
        for line_number, record in enumerate(records, 2):
            ordered_values = record if name == "a.csv" else record[::-1]
            expected.append(
                (name, line_number, *(value or None for value in ordered_values))
            )
    with configured(spark, SMALL_SPLIT_CONF):
        lines = read_lines(spark, str(tmp_path))
    parsed_df = parse_csv(lines, [Field("a_b"), Field("c")]).accepted
    assert rows(parsed_df, "ficheiro", "linha", "a_b", "c") == expected


def test_store_staging_is_idempotent_and_quarantines_malformed_lines(
    spark, warehouse, deliver
):
    files = {
        "sub/loja+1 é.csv": "N.I.F.;Caixa;Vendas ID;nif\n 1 ;x;7;2\n\nshort;line\n1;2;3;4;5\n",
        "only_header.csv": "vendas_id,nif",
        "empty.csv": "",
    }
    lines = read_lines(spark, deliver(files))
    for _ in range(2):
        ingest.stage_store_files(warehouse, lines, "monday")
    staged = rows(
        warehouse.read(ingest.STAGED_STORE_FILES),
        "ficheiro",
        "vendas_id",
        "nif",
        "data",
    )
    assert staged == [("sub/loja+1 é.csv", "7", " 1 ", None)]
    rejected = rows(warehouse.read(QUARANTINE), "referencia")
    assert rejected == [("sub/loja+1 é.csv:4",), ("sub/loja+1 é.csv:5",)]


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "nothing"))


def test_customer_columns_resolve_to_first_matching_alias(spark, warehouse, deliver):
    files = {
        "a.csv": "id,cliente_id,nome,email,data_nascimento\n9,1.0,, ZE@X ,5/3/1990\n9,,Rui,,\n",
        "b.csv": "Id-Cliente;NIF Cliente;Distrito\n2;77;\n",
    }
    ingest.stage_customer_files(warehouse, read_lines(spark, deliver(files)))
    assert rows(warehouse.read(ingest.STAGED_CUSTOMER_FILES)) == [
        (
            "a.csv",
            1,
            None,
            0,
            "ze@x",
            date(1990, 3, 5),
            "Desconhecido",
            None,
            "Desconhecido",
        ),
        ("b.csv", 2, "Sem Nome", 77, None, None, "Desconhecido", None, None),
    ]
    assert rows(warehouse.read(QUARANTINE), "referencia") == [("a.csv:3",)]


def test_product_file_merge_is_insert_only(spark, warehouse, deliver):
    files = {
        "b.csv": "id;nome;Preço\n1;late;1\n2;nan;2.665\nx;no id;1\n",
        "a.csv": "id\n1\n",
    }
    ingest.merge_product_files(warehouse, read_lines(spark, deliver(files)))
    ingest.merge_product_files(
        warehouse, read_lines(spark, deliver({"0.csv": "id,nome\n2,new"}))
    )
    stored = rows(warehouse.read(PRODUCTS), "produto_id", "nome", "marca", "preco")
    assert stored == [
        (1, None, "Desconhecida", 0),
        (2, None, "Desconhecida", Decimal("2.66")),
    ]


SPECIAL_CHARS_TEXT = 'a "{quoted}", \\ [x], "rating": 1 }{ é🙂\n'
VALID_FILES = {
    "typed.json": (
        '[{"_id": {"$oid": "a"}, "id_produto": 7, "rating": 4.50, "extra": {"x": [{}]}},\n'
        ' {"_id": "b", "id_produto": "7", "rating": " 5", "email": null},{},'
        ' {"_id": "c", "id_produto": 7.0}, {"_id": "c", "id_produto": 9223372036854775808}]\n'
    ),
    "long.json": json.dumps(
        [{"_id": "t", "review": SPECIAL_CHARS_TEXT}] * 80, indent=1
    ),
    "none.json": " [ ] ",
    "marked.json": '\ufeff[{"_id": "m"}]',
    "repeated.json": '[{"_id": {"$oid": "x", "$oid": "r"}, "id_produto": {"a": 1, "a": 2}}]',
}
MALFORMED_FILES = {
    "cut.json": '[{"_id": "x"}, {"_id": "y',
    "unclosed.json": '[{"_id": "x"}, {"_id": "y"}',
    "object.json": '{"_id": "x"}',
    "scalar.json": '[{"_id": "x"}, 1, {"_id": "y"}]',
    "null.json": '[null, {"_id": "x"}]',
    "nested.json": '[[{"_id": "x"}]]',
    "comma.json": '[{"_id": "x"},]',
    "no_comma.json": '[{"_id": "x"} {"_id": "y"}]',
    "twice.json": '[{"_id": "x"}] [{"_id": "y"}]',
    "smuggled.json": '[{"_id": "x"}], "more": []',
    "imitation.json": '[{"_id":"b"}],[{"data":"the file ends here"}]',
    "quotes.json": "[{'_id': 'x'}]",
    "blank.json": "\n",
}


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF])
def test_review_array_parsing_is_independent_of_split_size(spark, deliver, splits):
    input_dir = deliver(VALID_FILES | MALFORMED_FILES)
    with configured(spark, splits):
        documents = read_review_arrays(spark, input_dir)
    assert rows(documents.reviews) == sort_rows(
        [
            ("marked.json", "m", None, None, None, None, None),
            ("repeated.json", "r", None, None, None, None, None),
            ("typed.json", "a", None, 7, None, None, "4.50"),
            ("typed.json", "b", None, None, None, None, " 5"),
            *[
                ("typed.json", review_id, None, None, None, None, None)
                for review_id in (None, "c", "c")
            ],
            *[("long.json", "t", None, None, None, SPECIAL_CHARS_TEXT, None)] * 80,
        ]
    )
    assert rows(documents.rejects.rows, "referencia") == sorted(zip(MALFORMED_FILES))


def test_json_lines_reader_rejects_only_malformed_lines(spark, deliver):
    lines = ['{"_id": "a", "rating": 5}', "", '{"_id": ', "{}, {}", "3", '{"_id": "b"}']
    documents = read_review_lines(spark, deliver({"r.jsonl": "\n".join(lines)}))
    assert rows(documents.reviews, "review_id", "rating") == [("a", "5"), ("b", None)]
    assert rows(documents.rejects.rows, "linha") == [(3,), (4,), (5,)]

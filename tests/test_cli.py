"""In-process tests for the command-line interface."""

import csv
import json

import pytest

from entreposto.cli import main
from entreposto.streaming.customers import current_accounts
from entreposto.warehouse import model
from tests.small_shop import ROWS
from tests.support import rows


def test_job_command_writes_output(spark, shop_dir, warehouse, tmp_path):
    path_args = f"--sources {shop_dir} --warehouse {warehouse.folder.path} --output {tmp_path}/out"
    main(f"job dim_zone {path_args}".split())
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out"))
        == rows(warehouse.read(model.ZONES))
        != []
    )


def test_stream_and_ingest_commands_load_input_files(
    shop, shop_dir, warehouse, tmp_path
):
    shop["clientes_alteracoes"].write.parquet(f"{tmp_path}/inbox/clientes_alteracoes")
    (tmp_path / "produtos.csv").write_text("id;nome\n4;Cabo\n")
    warehouse_arg = f"--warehouse {warehouse.folder.path}"
    main(
        f"stream accounts --sources {shop_dir} --inbox {tmp_path}/inbox {warehouse_arg}".split()
    )
    main(f"ingest product-csv {tmp_path}/produtos.csv {warehouse_arg}".split())
    assert (1, "Faro") in rows(current_accounts(warehouse), "cliente_id", "distrito")
    assert rows(warehouse.read(model.PRODUCTS), "produto_id", "nome") == [(4, "Cabo")]


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "sales_by_zone\n      Revenue, units" in capsys.readouterr().out

"""End-to-end tests from archives to dashboard and report on ten hand-checked synthetic companies."""

import csv

import pytest

from firmlake import cli
from firmlake.jobs.medallion import Lake
from firmlake.operators.board import MarketSegment
from tests.support import make_registry_csv, write_files, make_zip

COMPANIES = r"""
"00000191";"  Banco Alfa s.a. ";"2046";"10";"5000000,00";"05";""
"00000272";"padaria são joão ltda";"2062";"49";"10000,00";"01";""
"00000353";"Beta; ""Gama"" Ltda";"2062";"49";"10000,01";"03";""
"10000000";"Delta ME";"2135";"50";"100000,00";"01";""
"20000000";"Épsilon SA";"2046";"10";"1000000,00";"05";""
"30000000";"Capital Zero";"2135";"50";"0,00";"01";""
"40000000";"Milhar Ltda";"2062";"49";"1.000,00";"01";""
"50000000";"Sem Natureza";"";"49";"500,50";"01";""
"60000000";"Sem Filial\";"2135";"50";"2500,00";"01";""
"70000000";"Negativa";"2062";"49";"-1,00";"01";""
"""
# Company key, opening date, activity code and city code.
ESTABLISHMENTS = [
    ("00000191", "19660801", "6422100", "9701"),
    ("00000191", "20200229", "6422100", "7107"),
    ("272", "20200115", "1091102", "7107"),
    ("00000353", "20210229", "0111301", "0033"),
    ("10000000", "00000000", "9999999", "1001"),
    ("20000000", "20210630", "0111301", "1002"),
    ("30000000", "20190101", "1091102", "7107"),
    ("40000000", "20190101", "1091102", "7107"),
    ("50000000", "20210701", "", ""),
    ("99999999", "20220101", "1091102", "7107"),
]
CODE_LISTS = {
    "Naturezas": "2046;Sociedade Anônima\n2062;Sociedade Limitada\n2135;Empresário Individual",
    "Cnaes": "0111301;Cultivo de arroz\n1091102;Padaria\n6422100;Bancos",
    "Municipios": "9701;BRASILIA\n7107;SAO PAULO\n0033;D'OESTE\n1001;BOM JESUS\n1002;BOM JESUS",
}


@pytest.fixture(scope="module")
def snapshot(tmp_path_factory) -> str:
    establishment_rows = [
        (
            company_key,
            *[""] * 9,
            opening_date,
            activity_code,
            *[""] * 8,
            city_code,
            *[""] * 9,
        )
        for company_key, opening_date, activity_code, city_code in ESTABLISHMENTS
    ]
    csv_files = {name: text.encode("latin-1") for name, text in CODE_LISTS.items()}
    csv_files |= {
        "Empresas0": COMPANIES.encode("latin-1"),
        "Estabelecimentos0": make_registry_csv(establishment_rows),
    }
    archives = {
        f"{name}.zip": make_zip({"data": content})
        for name, content in csv_files.items()
    }
    return write_files(tmp_path_factory.mktemp("download") / "2026-02", archives)


@pytest.fixture(scope="module")
def lake(spark, snapshot, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    assert cli.main(["job", "refresh_medallion", snapshot, root]) == 0
    return root


def get_panel_rows(rows, panel_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns)
        for row in rows
        if row.painel == panel_name
    ]


def test_city_filter_is_pushed_down_to_gold_scan(spark, lake, capsys):
    tables = Lake(spark, lake)
    lookup_dfs = tables.silver("sectors"), tables.silver("cities")
    tables.gold().filter(MarketSegment(city="BOM JESUS").by_codes(*lookup_dfs)).explain(
        "formatted"
    )
    assert "PushedFilters: [In(cod_municipio, [1001,1002])]" in capsys.readouterr().out


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, capsys):
    arguments = ["job", "build_gold", str(tmp_path / "absent"), str(tmp_path / "gold")]
    assert cli.main(arguments) == 1
    assert "there is no folder" in capsys.readouterr().err

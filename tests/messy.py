"""Generators for small landed tables in which nearly every row covers an edge case.

All names, emails and password hashes are synthetic, and the corrupt archives
are intentional.
"""

import random
import zipfile
from datetime import datetime, timedelta

from firmlake.schemas import COMPANY_FIELDS, ESTABLISHMENT_FIELDS
from firmlake.sources.landed import LANDED_SCHEMAS
from tests.support import make_registry_csv, write_table, make_zip

HOT_KEY = "00000007"
EDGE_CASE_KEYS = [None, "00000000", "0", "7", "123456789", "12.345", "31 "]
NAMES = [
    *(
        None,
        " ",
        "NA",
        "\tpadaria são joão\xa0",
        "Padaria São João",
        'Beta; "Gama"',
        "fim\\",
    ),
    *("duas\nlinhas", "cr\r\nlf", "\x85ÉPSILON S.A.", "zeta  ltda", "x" * 5000),
]
CAPITALS = [
    *(
        None,
        "0,00",
        "-1,00",
        "1.000,00",
        "inf",
        "1e3",
        "0,004",
        "0,005",
        " 250,5 ",
        "R$ 5,00",
    ),
    *(
        "10000,00",
        "10000,01",
        "100000,00",
        "1000000,00",
        "1000000,01",
        "9999999999999999,99",
    ),
    *("10000000000000000,00", "1d", "0,01", "0,02"),
]
NATURES = [
    None,
    "2062",
    "2062",
    "2062.0",
    " 2046",
    "2135",
    "260-3",
    "9",
    "0",
    "99999999999",
    "77",
]
DATES = [
    *(
        None,
        "0",
        "00000000",
        "20210229",
        "2020011",
        "2020-01-01",
        " 20200101",
        "00000101",
    ),
    *(
        "00010101",
        "15000101",
        "99991231",
        "20200229",
        "20160101",
        "20171231",
        "20250630",
    ),
]
SECTOR_CODES = [
    None,
    "0111301",
    "111301.0",
    "4700001",
    "4700001",
    "4700002",
    "5600001",
    "1-1",
    "8",
]
SECONDARY = [
    None,
    "",
    "4700002",
    "4700001, 4700002,4700002,x",
    "0111301,0,5600001,",
    "4700003",
]
CITY_CODES = [None, "0033", "33", "33", "1001", "1002", "7107", "EX", "0000", "4242"]
EMAILS = [None, "", "a@example.com", "A@example.com", "a@example.com ", "b@example.com"]

CODE_LISTS = {
    "raw_natures": [
        *[
            ("2062", "Limitada"),
            ("2062", "Limitada"),
            ("2046.0", " Anônima\xa0"),
            ("9", None),
        ],
        *[
            ("2135", "Limitada"),
            ("2135", "limitada"),
            ("S/C", "Sem código"),
            (None, "Nula"),
        ],
    ],
    "raw_sectors": [
        *[
            ("0111301", "Arroz"),
            ("0111301", 'Cultivo; "arroz"'),
            ("5600001", None),
            ("0", "Zero"),
        ],
        *[
            (code, "Comércio de tralhas e miudezas")
            for code in ("4700001", "4700002", "4700002")
        ],
        *[("4700003", "Todos"), ("x", "Ilegível")],
    ],
    "raw_cities": [
        *[
            ("0033", "PORTO D'ALVURIM"),
            ("34", "PORTO D'ALVURIM"),
            ("7107", " São Paulo "),
        ],
        *[
            ("1001", "BOM JESUS"),
            ("1002", "BOM JESUS"),
            ("1002", "BOM JESUS"),
            ("7107", None),
        ],
        *[
            ("5", "ERMO"),
            ("6", "ERMO"),
            (None, "ERMO"),
            ("0", ""),
            ("9", "😀"),
            ("10", "ｚ"),
        ],
    ],
}


def make_company_rows(rng: random.Random, count: int) -> list[dict]:
    def make_row() -> dict:
        return {
            "cnpj_basico": _key(rng, hot_share=0.02),
            "razao_social": rng.choice(NAMES),
            "natureza_juridica": rng.choice(NATURES),
            "qualificacao_responsavel": rng.choice([None, "49"]),
            "capital_social": rng.choice(
                [rng.choice(CAPITALS), f"{rng.randrange(10**6)},50"]
            ),
            "porte": rng.choice([None, "01", "05"]),
        }

    return _add_landing_metadata(rng, [make_row() for _ in range(count)])


def make_establishment_rows(rng: random.Random, count: int) -> list[dict]:
    def make_row() -> dict:
        return {
            "cnpj_basico": _key(rng, hot_share=0.4),
            "matriz_filial": rng.choice([None, "1", "2", "2"]),
            "situacao_cadastral": rng.choice([None, "02", "2", "08"]),
            "data_situacao": rng.choice(DATES),
            "data_abertura": rng.choice(DATES),
            "cnae_fiscal": rng.choice(SECTOR_CODES),
            "cnae_secundaria": rng.choice(SECONDARY),
            "complemento": rng.choice(NAMES[:-1]),
            "cod_municipio": rng.choice(CITY_CODES),
            "ddd_1": rng.choice([None, " ", "1", "11 "]),
            "telefone_1": rng.choice([None] * 150 + ["", "1", "11"]),
            "email": rng.choice(
                [None] * 30 + [" ", f"C{rng.randrange(60)}@example.com "]
            ),
        }

    return _add_landing_metadata(rng, [make_row() for _ in range(count)])


def make_account_rows(rng: random.Random) -> list[dict]:
    emails = ["a@example.com", *[f"u{i}@example.com" for i in range(0, 40, 2)]]
    return [
        {
            "id": 3 * i + 2,
            "nome_completo": rng.choice([None, "", " Ana "]),
            "email": email,
            "hashed_password": f"$mock${i}",
            "is_active": rng.choice([True, False, None]),
        }
        for i, email in enumerate(emails)
    ]


def make_request_rows(rng: random.Random, count: int) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "requested_at": datetime(2026, 2, 1)
            + timedelta(minutes=30 * rng.randrange(40)),
            "received_at": datetime(2026, 2, 3),
            "kind": rng.choice(
                ["signup", "signup", "erase", "login", "login", "reset"]
            ),
            "email": rng.choice(
                [rng.choice(EMAILS), f"u{rng.randrange(50)}@example.com"]
            ),
            "nome_completo": rng.choice([None, f"Nome {request_id}"]),
            "hashed_password": rng.choice([None, *[f"$mock$r{request_id}"] * 4]),
        }
        for request_id in range(count)
    ]
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def make_download_files(rng: random.Random) -> dict[str, bytes]:
    def to_csv(rows: list[dict], fields, line_end: str = "\r\n") -> bytes:
        return make_registry_csv(
            [[row.get(field) for field in fields] for row in rows], line_end
        )

    def make_companies_csv(count: int, line_end: str = "\r\n") -> bytes:
        return to_csv(make_company_rows(rng, count), COMPANY_FIELDS, line_end)

    def make_establishments_zip(count: int) -> bytes:
        return make_zip(
            {"b": to_csv(make_establishment_rows(rng, count), ESTABLISHMENT_FIELDS)}
        )

    ragged_csv = b'\n\r\n1;short\n2;"long";3;4;5;6;7;8;9\r\n;;;\n \n""\n3;NA;;;1e3'
    valid_zip = make_zip(
        {"z-first": make_companies_csv(60), "a-second": make_companies_csv(5)}
    )
    uncompressed_zip = make_zip({"c": make_companies_csv(40)}, zipfile.ZIP_STORED)
    bad_checksum_zip = (
        uncompressed_zip[:200]
        + bytes([uncompressed_zip[200] ^ 1])
        + uncompressed_zip[201:]
    )
    natures_zip = make_zip({"n": make_registry_csv(CODE_LISTS["raw_natures"])})
    return {
        "2026-02/Empresas0.zip": valid_zip,
        "2026-02/Empresas0 (1).zip": valid_zip,
        "2026-02/EMPRESAS1.ZIP": make_zip(
            {"c": make_companies_csv(30, "\n") + ragged_csv}
        ),
        "2026-02/Empresas2.zip": valid_zip[: len(valid_zip) // 2],
        "2026-02/Empresas3.zip": bad_checksum_zip,
        "2026-02/Empresas4.zip": make_zip({}),
        "2026-02/Empresas5.zip": make_zip({"empty": b""}),
        "2026-02/Empresas6.zip": b"<html>not found</html>",
        "2026-02/Empresas7.zip": b"",
        "2026-02/Empresas8.zip.part": valid_zip,
        "2026-02/Estabelecimentos de empresas 50%.zip": make_zip(
            {"c": make_companies_csv(5)}
        ),
        "2026-02/antigos/Empresas0.zip": valid_zip,
        "2026-02/Estabelecimentos0.zip": make_establishments_zip(150),
        "2026-02/estabelecimentos1.Zip": make_establishments_zip(20),
        "2026-02/Estabelecimentos2.zip": make_establishments_zip(20)[:-5],
        "2026-02/Cnaes.zip": make_zip(
            {"s": make_registry_csv(CODE_LISTS["raw_sectors"])}
        ),
        "2026-02/Naturezas.zip": natures_zip[:40],
        "2026-02/municipios.zip": natures_zip,
        "2026-02.zip": make_zip(
            {
                "2026-02/": b"",
                "2026-02/Empresas1.zip": make_zip(
                    {"c": make_companies_csv(50) + ragged_csv}
                ),
                "2026-02/Empresas2.zip": bad_checksum_zip,
                "2026-02/Naturezas.zip": natures_zip,
            }
        ),
        "2026-02_1.ZIP": make_zip(
            {"empresas9.zip": valid_zip, "Empresas.txt": b"x"}, zipfile.ZIP_STORED
        ),
        "2026-02_2.zip": b"PK cut short",
        "unpacked/Empresas0.csv": make_companies_csv(40) + ragged_csv,
        "unpacked/Empresas1.CSV": make_companies_csv(10, "\n"),
        "unpacked/empty.csv": b"",
        "unpacked/deeper/Empresas2.csv": make_companies_csv(5),
    }


def make_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "arrived_at": datetime(2026, 2, 16), "content": content}
        for path, content in files.items()
    ]


def write_messy_tables(folder, seed: int = 1) -> str:
    """Write all landed tables, splitting the large ones into multiple part files."""
    rng = random.Random(seed)
    current_companies = make_company_rows(rng, 300)
    unchanged_rows = [
        {**row, "shard": row["shard"] + 10} for row in current_companies[:150]
    ]
    tables = {
        "raw_companies": current_companies,
        "raw_companies_prior": make_company_rows(rng, 150) + unchanged_rows,
        "raw_establishments": make_establishment_rows(rng, 2500),
        "accounts": make_account_rows(rng),
        "account_requests": make_request_rows(rng, 400),
        "snapshot_files": make_file_rows(make_download_files(rng)),
    }
    establishments = tables["raw_establishments"]
    unchanged_rows = [
        {**row, "shard": row["shard"] + 10} for row in establishments[:1200]
    ]
    tables["raw_establishments_prior"] = (
        make_establishment_rows(rng, 600) + unchanged_rows
    )
    for row in establishments + tables["raw_establishments_prior"]:
        row_rng = random.Random(row["record_no"])
        row["cnpj_ordem"] = row_rng.choice(
            [None, "0000", "1", "0001", "1 ", str(row_rng.randrange(300))]
        )
        row["logradouro"] = row_rng.choice([None, " rua a", "RUA A", "Rua B"])
    for table, rows in tables.items():
        for part in range(3):
            write_table(folder, table, rows[part::3], f"part-{part}")
    for table, entries in CODE_LISTS.items():
        write_table(
            folder,
            table,
            [{"codigo": code, "descricao": label} for code, label in entries],
        )
    return str(folder)


def write_empty_tables(folder) -> str:
    for table in LANDED_SCHEMAS:
        write_table(folder, table, [])
    return str(folder)


def _key(rng: random.Random, hot_share: float) -> str | None:
    sample = rng.random()
    if sample < hot_share:
        return HOT_KEY
    return rng.choice(EDGE_CASE_KEYS) if sample > 0.9 else f"{rng.randrange(200):08d}"


def _add_landing_metadata(rng: random.Random, rows: list[dict]) -> list[dict]:
    landed_rows = [
        {**row, "shard": rng.randrange(3), "record_no": n}
        for n, row in enumerate(rows, 1)
    ]
    landed_rows += rng.choices(landed_rows, k=len(landed_rows) // 10)
    rng.shuffle(landed_rows)
    return landed_rows

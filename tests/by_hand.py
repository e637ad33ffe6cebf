"""Row-by-row Python reference implementation of the warehouse rules, to verify Spark results."""

import csv
import io
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.support import read_rows

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
CENT = Decimal("0.01")


def key(text):
    return None if text is None else text.lstrip("0")


def name(text):
    return None if text is None else text.strip().upper()


def number(text):
    return (
        Decimal(text) if text is not None and NUMBER_PATTERN.fullmatch(text) else None
    )


def code(text):
    value = number(text)
    return int(value) if value is not None and -(2**31) - 1 < value < 2**31 else None


def capital(text):
    value = number(text and text.replace(",", "."))
    if value is None or value.copy_abs() >= Decimal("9999999999999999.995"):
        value = Decimal(0)
    return value.quantize(CENT, ROUND_HALF_UP) + 0


def day(text):
    if text is None or not re.fullmatch(r"\d{8}", text, re.ASCII):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def company(fields):
    return key(fields[0]), name(fields[1]), code(fields[2]) or 0, capital(fields[4])


def establishment(fields):
    return key(fields[0]), day(fields[10]), code(fields[11]) or 0, code(fields[20]) or 0


def parse_csv_records(content: bytes, num_fields: int) -> list[tuple]:
    reader = csv.reader(
        io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
    )
    return [
        tuple(f or None for f in (row + [""] * num_fields)[:num_fields])
        for row in reader
        if row
    ]


def read_archive_records(content: bytes, num_fields: int) -> list[tuple] | None:
    """Return the records of the first member, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        csv_bytes = archive.read(archive.infolist()[0])
    except Exception:
        return None
    return parse_csv_records(csv_bytes, num_fields)


def read_bundle_members(content: bytes) -> dict[str, bytes]:
    try:
        bundle = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return {}
    return {member: bundle.read(member) for member in bundle.namelist()}


class Download:
    """Reference reader for the files in a `snapshot_files` table."""

    CODE_LISTS = {
        "Cnaes.zip": "sectors",
        "Municipios.zip": "cities",
        "Naturezas.zip": "natures",
    }
    WIDTHS = {
        "companies": 7,
        "establishments": 30,
        "sectors": 2,
        "cities": 2,
        "natures": 2,
    }

    def __init__(self, data_dir):
        rows = read_rows(data_dir, "snapshot_files")
        self.files = {row["file_path"]: row["content"] for row in rows}

    def role(self, path: str) -> str | None:
        folder, _, file_name = path.rpartition("/")
        if folder != "2026-02" or not file_name.lower().endswith(".zip"):
            return None
        if "EMPRE" in file_name.upper():
            return "companies"
        if "ESTABELE" in file_name.upper():
            return "establishments"
        return self.CODE_LISTS.get(file_name)

    def landed(self, table: str) -> list[tuple]:
        """Return the file path, record number and fields of every record for `table`."""
        return [
            (path, record_no, *fields)
            for path, content in self.files.items()
            if self.role(path) == table
            for record_no, fields in enumerate(
                read_archive_records(content, self.WIDTHS[table]) or [], 1
            )
        ]

    def records(self, table: str) -> list[tuple]:
        return [row[2:] for row in self.landed(table)]

    def in_bundle(self, archive_name: str, num_fields: int) -> list[tuple]:
        members = read_bundle_members(self.files.get("2026-02.zip", b""))
        return (
            read_archive_records(
                members.get(f"2026-02/{archive_name}", b""), num_fields
            )
            or []
        )

    def unpacked(self) -> list[tuple]:
        return [
            (path, *fields)
            for path, content in self.files.items()
            if re.fullmatch(r"unpacked/[^/]*\.(?i:csv)", path)
            for fields in parse_csv_records(content, 7)
        ]

    def gold(self) -> list[tuple]:
        companies_by_key = {}
        for company_key, legal_name, _, share_capital in map(
            company, self.records("companies")
        ):
            companies_by_key.setdefault(company_key, []).append(
                (legal_name, share_capital)
            )
        return [
            (company_key, *company_values, *branch_values)
            for company_key, *branch_values in map(
                establishment, self.records("establishments")
            )
            if company_key is not None
            for company_values in companies_by_key.get(company_key, [])
        ]


def apply_requests(accounts: list[dict], requests: list[dict]) -> tuple[dict, dict]:
    """Apply requests in time order; return the final accounts by email and outcomes by request ID."""
    accounts_by_email = {row["email"]: {**row, "request_id": None} for row in accounts}
    outcomes = {}
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        kind, email = request["kind"], request["email"]
        if request["request_id"] in outcomes:
            continue
        if kind == "signup" and None in (email, request["hashed_password"]):
            outcome = "invalid"
        elif kind == "signup":
            outcome = "duplicate" if email in accounts_by_email else "created"
            accounts_by_email.setdefault(
                email, {**request, "is_active": True, "id": None}
            )
        elif kind == "erase":
            outcome = "erased" if accounts_by_email.pop(email, None) else "unknown"
        elif kind == "login":
            outcome = "found" if email in accounts_by_email else "unknown"
        else:
            outcome = "ignored"
        outcomes[request["request_id"]] = (kind, email, outcome)
    return accounts_by_email, outcomes

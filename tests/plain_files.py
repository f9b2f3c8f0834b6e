"""Reference parser for delivered files, built on Python's csv module, used to verify the Spark code."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from casario.schema import DATE_COLUMNS, INTEGER, MONEY, get_column_types

NULL_MARKERS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"}


@dataclass
class PlainFile:
    id: int
    table: str
    header: list[str]
    records: list[list[str]]

    @classmethod
    def of(cls, delivery: dict) -> "PlainFile":
        charset = "latin1" if delivery["codificacao"] == "latin1" else "utf-8-sig"
        text = delivery["conteudo"].decode(charset, "replace")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        column_names = [name.strip().lower().replace(" ", "_") for name in header]
        return cls(delivery["id_remessa"], delivery["tabela"], column_names, records)

    @property
    def surplus(self) -> int:
        return sum(len(record) > len(self.header) for record in self.records)

    def rows(self) -> list[dict]:
        column_types = get_column_types(self.table)
        rows = []
        for record in self.records:
            if len(record) <= len(self.header):
                fields = list(zip(self.header, record))
                first_values = dict(reversed(fields))
                row = {
                    name: _cast_value(
                        name, column_types[name], first_values.get(name, "")
                    )
                    for name in column_types
                }
                extras = [
                    f"{n}={v}"
                    for n, v in fields
                    if n not in column_types and v not in NULL_MARKERS
                ]
                rows.append({"id_remessa": self.id, **row, "extras": sorted(extras)})
        return rows


def parse_iso_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _cast_value(name: str, kind, text: str):
    if text in NULL_MARKERS:
        return None
    if name in DATE_COLUMNS:
        return parse_iso_date(text)
    if kind not in (INTEGER, MONEY):
        return text
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    number = Decimal(text)
    if kind == MONEY:
        return (
            number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(number) < 10**16
            else None
        )
    return int(number) if number == int(number) and abs(number) < 2**63 else None

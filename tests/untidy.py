"""Generate small random tables with nulls, duplicates, conflicts, ties, hot keys and edge cases.

All names, taxpayer numbers (CPFs) and mojibake are synthetic test data.
"""

import csv
import io
import random
from datetime import date, timedelta

from casario.schema import DELIVERED_TABLES, SCHEMAS
from casario.vocabulary import EXTRACT_DATE, STAGES
from tests.support import feed_timestamp


def to_mojibake(text: str) -> str:
    return text.encode().decode("latin1")


INVALID_DATES = [
    "",
    "2025-02-30",
    "2024",
    "2024-1-05",
    " 2024-01-05",
    "05/01/2024",
    "0000-01-01",
]
STATUSES = ["Em execução", "Concluído"] * 4 + [
    "Contratado",
    "Paralisado",
    "Cancelado",
] * 2
EDGE_CASE_STATUSES = [
    "Em análise",
    "concluído",
    to_mojibake("Concluído"),
    to_mojibake(to_mojibake("Em execução")),
]
PAYMENT_STATUSES = ["Pago"] * 6 + ["Em aberto"] * 3 + ["Devolvido", "pago"]
PROJECT_NAMES = [
    "A",
    ' "B", 2 ',
    "C\\D",
    "E\nF",
    "G\r\nH",
    "NA",
    "",
    "Łódź Ã£",
    "ç" * 3000,
]
CONTRACT_VALUES = [
    0,
    -100,
    100,
    100_000,
    9_999_999.99,
    10_000_000,
    20_000_000,
    250_000_000,
]
AMOUNTS = [
    0,
    -50,
    0.01,
    100,
    100,
    100,
    5_000_000,
    25_000_000,
    50_000_000,
    120_000_000.55,
]
INCOMES = [0, -1, 1200.5, 2640, 2640.01, 4400, 4400.01, 999_999]
INCOME_BAND_LABELS = [
    "Faixa 1",
    " FAIXA 2 ",
    "faixa  3",
    "ATÉ R$ 2.640",
    "ate r$ 2.640",
    "R$ 2.641 a R$ 4.400",
    "R$ 4.401 ou mais",
    "Faixa 3 (acima de R$ 4.400)",
    "2x641",
    "",
]
FULL_WIDTH_DIGITS = str.maketrans("0123456789", "０１２３４５６７８９")


class _RandomDataGenerator(random.Random):
    def key(self, max_id: int) -> int:
        """Return a skewed random ID: the hot key 1 a third of the time, otherwise uniform."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def day(self, *days_ago: int) -> str:
        if self.random() < 0.08:
            return self.choice(INVALID_DATES)
        return str(
            EXTRACT_DATE - timedelta(self.choice(days_ago) + self.randint(-1, 1))
        )

    def with_gaps(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.05 else value for name, value in row.items()
        }

    def with_copies(self, rows: list[dict], heavy: int = 0) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 8)
            + self.choices(rows, k=3) * heavy
        )
        self.shuffle(rows)
        return rows


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    project_ids = [*range(2, 120), *rng.choices(range(2, 120), k=12)]
    hot_project = _generate_project(rng, 1) | {
        "id_projeto": 1,
        "valor_total": 900_000_000,
    }
    return {
        "municipios": rng.with_copies(
            [_generate_municipality(rng, n) for n in [*range(1, 40), 5, 6, 7]]
        ),
        "projetos": rng.with_copies(
            [hot_project, *(_generate_project(rng, n) for n in project_ids)]
        ),
        "beneficiarios": rng.with_copies(
            [_generate_beneficiary(rng) for _ in range(500)], heavy=20
        ),
        "pagamentos": rng.with_copies(
            [_generate_payment(rng, 700) for _ in range(900)], heavy=30
        ),
        "projetos_revisoes": rng.with_copies(
            [_generate_revision(rng, n) for n in range(300)], heavy=10
        ),
        "pagamentos_eventos": rng.with_copies(
            [_generate_event(rng, n) for n in range(700)], heavy=10
        ),
        "remessas": _generate_deliveries(rng),
    }


def _generate_municipality(rng: _RandomDataGenerator, municipality_id: int) -> dict:
    state = rng.choice(["AA", "AA", "BB", "BB", "aa", "CC", "DD"])
    return rng.with_gaps(
        {
            "id_municipio": municipality_id,
            "nome_municipio": rng.choice(
                [f"São {letter}" for letter in "ABCDEFG"] + ["NA", ""]
            ),
            "uf": state,
            "populacao": rng.choice([0, 900, 25_000, 400_000]),
            "idhm": rng.choice([-1.0, 7.0, *(rng.random() for _ in range(20))]),
            "deficit_habitacional": (
                0 if state == "DD" else rng.choice([0, 10, 10, 500])
            ),
        }
    )


def _generate_project(rng: _RandomDataGenerator, project_id: int) -> dict:
    contract_value = rng.choice(CONTRACT_VALUES)
    return rng.with_gaps(
        {
            "id_projeto": project_id,
            "id_municipio": rng.key(45),
            "nome_projeto": rng.choice(PROJECT_NAMES),
            "programa": rng.choice(["Teto", "Teto", "Chave", "teto"]),
            "modalidade": rng.choice(["Faixa 1"] * 5 + ["Faixa 2"]),
            "tipologia": rng.choice(["Casa"] * 5 + ["Sobrado"]),
            "situacao": rng.choice(STATUSES + EDGE_CASE_STATUSES),
            "unidades_previstas": rng.choice([0, 1, 3, 8, 40, 200, 640]),
            "unidades_entregues": rng.choice([0, 1, 8, 300]),
            "valor_total": contract_value,
            "valor_repassado": round(
                contract_value * rng.choice([0, 0.4, 0.49994, 0.49995, 0.5, 1, 2]), 2
            ),
            "dt_inicio": rng.day(30, 366, 400, 900),
            "dt_conclusao_prevista": rng.day(-400, -245, -184, 0, 200),
            "dt_conclusao_real": rng.choice(
                [None, rng.day(0, 200, 500), rng.day(0, 200)]
            ),
        }
    )


def _generate_beneficiary(rng: _RandomDataGenerator) -> dict:
    digits = rng.choice([f"{rng.randint(1, 400):011d}"] * 9 + ["0" * 11, "7" * 11])
    cpf = f"{digits[:3]}.{digits[3:6]}.{digits[6:9]}-{digits[9:]}"
    edge_case_cpfs = [
        digits,
        f"\t{cpf} ",
        f"{cpf}\n",
        cpf[:-1],
        cpf.translate(FULL_WIDTH_DIGITS),
        "N/A",
        "",
    ]
    name = "".join(rng.choices("aaAé 😀", k=rng.randint(0, 6)))
    income = rng.choice([rng.choice(INCOMES), rng.randint(99_000, 101_000) / 100])
    birth_date = date(1980, 1, 1) + timedelta(rng.key(30))
    return rng.with_gaps(
        {
            "id_beneficiario": rng.randint(-50, 3000),
            "id_projeto": rng.key(200),
            "cpf": rng.choice([cpf] * 7 + edge_case_cpfs),
            "sexo": rng.choice(["F", "F", "M", "f"]),
            "renda_mensal": income,
            "faixa_renda": rng.choice(INCOME_BAND_LABELS),
            "nome": name,
            "dt_nascimento": rng.choice(
                [str(birth_date)] * 8 + ["1900-01-01", "1980-02-30"]
            ),
        }
    )


def _generate_payment(rng: _RandomDataGenerator, max_id: int) -> dict:
    return rng.with_gaps(
        {
            "id_pagamento": rng.randint(-5, max_id),
            "id_projeto": rng.key(130),
            "etapa": rng.choice([*STAGES, *STAGES[:2], to_mojibake("Instalações")]),
            "valor_pago": rng.choice(AMOUNTS),
            "dt_pagamento": rng.day(0, 7, 30, 90, 180, 365, 600),
            "status_pagamento": rng.choice(PAYMENT_STATUSES),
        }
    )


def _generate_timestamps(rng: _RandomDataGenerator) -> tuple:
    """Return (event time, arrival time) on a coarse grid to produce ties and exact deadlines."""
    event_hours = 120 * rng.randint(0, 20) + rng.choice(
        [0, 0, 0, 1, -1 / 3_600_000_000]
    )
    return feed_timestamp(event_hours), feed_timestamp(
        event_hours + rng.choice([0, 1, 24, 24.001, 900])
    )


def _generate_revision(rng: _RandomDataGenerator, revision_id: int) -> dict:
    revised_at, received_at = _generate_timestamps(rng)
    metadata = {
        "id_revisao": revision_id,
        "revisado_em": revised_at,
        "recebido_em": received_at,
    }
    return (
        metadata
        | {"operacao": rng.choice("IUUUUUDd")}
        | _generate_project(rng, rng.key(140))
    )


def _generate_event(rng: _RandomDataGenerator, event_id: int) -> dict:
    occurred_at, received_at = _generate_timestamps(rng)
    metadata = {
        "id_evento": event_id,
        "ocorrido_em": occurred_at,
        "recebido_em": received_at,
    }
    return metadata | _generate_payment(rng, 200)


def _generate_deliveries(rng: _RandomDataGenerator) -> list[dict]:
    files = [_generate_delivery(rng, table) for table in DELIVERED_TABLES * 25]
    files += [
        {"tabela": "projetos", "codificacao": None, "conteudo": b""},
        {
            "tabela": "pagamentos",
            "codificacao": "UTF-8",
            "conteudo": b"\xef\xbb\xbf\r\n\n",
        },
        {
            "tabela": "beneficiarios",
            "codificacao": None,
            "conteudo": b'nome\n""\n \nA\xff\xc3B\n',
        },
        {
            "tabela": "municipios",
            "codificacao": "latin1",
            "conteudo": "uf\nç\n".encode(),
        },
    ]
    files += [rng.choice(files) | {"codificacao": "latin1"} for _ in range(4)]
    return [
        file | {"id_remessa": delivery_id, "recebido_em": feed_timestamp(delivery_id)}
        for delivery_id, file in enumerate(rng.with_copies(files, heavy=2))
    ]


def _generate_delivery(rng: _RandomDataGenerator, table: str) -> dict:
    make_row = {
        "projetos": lambda: _generate_project(rng, rng.randint(1, 50)),
        "beneficiarios": lambda: _generate_beneficiary(rng),
        "pagamentos": lambda: _generate_payment(rng, 50),
    }[table]
    columns = [name for name in SCHEMAS[table].names if rng.random() > 0.15]
    columns += rng.choices(
        ["observação", "a.b", "agente_local", *columns], k=rng.randint(0, 3)
    )
    rng.shuffle(columns)
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', ' ').title()}\t"]
    )
    edge_case_fields = [
        "NA",
        "null",
        "None",
        "na",
        " ",
        "12.0",
        "12.5",
        "-0.005",
        "1.005",
        "1,5",
        "R$ 3",
    ]
    edge_case_fields += ["+7", " 7", "1e3", "9" * 25, '"', "a,\n\n,b", "١٢"]

    buffer = io.StringIO(newline="")
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(map(format_header, columns))
    for _ in range(rng.choice([0, 3, 12])):
        row = make_row()
        fields = [row.get(name, "x") for name in columns]
        fields = [
            rng.choice(edge_case_fields) if rng.random() < 0.2 else field
            for field in fields
        ]
        writer.writerow(rng.choice([fields] * 6 + [fields[:-2], fields + [""], []]))

    actual_encoding, declared_encoding = rng.choice(
        [
            ("utf-8", "UTF-8"),
            ("utf-8-sig", None),
            ("latin1", "latin1"),
            ("utf-8", "latin1"),
        ]
    )
    content = rng.choice(
        [buffer.getvalue(), buffer.getvalue().removesuffix(line_terminator)]
    )
    encoded = content.encode(actual_encoding, "replace")
    return {"tabela": table, "codificacao": declared_encoding, "conteudo": encoded}

"""Small test tables dense with edge cases. All data is synthetic, including the corrupted files."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import corrupt_archive, zip_bytes

TABLE_NAMES = (
    "works work_areas companies partners lookup_responses incoming_companies incoming_partners "
    "landed_archives landed_csvs"
).split()

KEYS = [f"{company:08d}{branch:04d}99" for company in range(1, 25) for branch in (1, 2)]
WORK_IDS = [f"{number:04d}" for number in range(70)] + [
    None,
    "",
    "1",
    "0001 ",
    "é",
    "😀",
    "\uffee",
]
DATES = [
    *(
        "2020-01-01",
        "2019-12-31",
        "2021-3-4",
        "2022/03/04",
        "2021-03-31",
        "2024-02-29",
        "2023-02-29",
        "9999-12-31",
    ),
    *(
        " \t2021-03-04\n",
        "2021-03-04T9:30 x\ny",
        "2021-03-04 9:3",
        "2021-03-04 rev",
        "2021/03-04",
        "2021-03-04\u00a0",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2021",
        "20210304",
        "２０２１-03-04",
        "12021-03-04",
        "",
        None,
    ),
]
AMOUNTS = [
    "10",
    "10.5",
    "0.00",
    "999999999999.99",
    "1234567890123",
    "1.234",
    "1,5",
    "-3",
    " 4",
    "5\n",
    "5.",
    "",
    None,
]
NUMBERS = [
    "1500.5",
    " 7 ",
    "1e3",
    "-.5E-1",
    "+2.",
    "INF",
    "-Infinity",
    "nan",
    "1,5",
    "1d",
    "0x10",
    "1_0",
    "",
    " ",
    None,
]
TEXTS = [
    "A",
    "a",
    "",
    " x ",
    "Ação",
    'say "hi"',
    "a;b,c|d\te",
    "two\nlines",
    "cr\r",
    "crlf\r\n.",
    "\\",
    "😀",
    "null",
    None,
]
PEOPLE = [
    "ANA LIMA",
    "Ana Lima",
    "JOÃO REIS",
    "JOAO REIS",
    "MARIA DAS DORES",
    "MARIA DAS DORS",
    "",
    None,
]
FIRM_NAMES = [
    "CONSTRUTORA SOL LTDA",
    "Construtora Sól Ltda.",
    "CONSTRUTORA SOL LTD",
    "OBRAS MAR",
    "ABC",
    "AB",
    "--",
    None,
]
TIMESTAMPS = [
    *(
        "2025-06-30 23:59:59.999999",
        "2025-07-01 00:00:00",
        "2025-07-01T00:00:00",
        "2018-11-04 00:30:00.5",
    ),
    *(
        "2025-07-01 24:00:00",
        "2025-07-01 00:00:00Z",
        "2025-07-01 00:00:00\n",
        "2025-07-01",
        "0000-01-01 00:00:00",
    ),
    None,
]
STATUSES = ["ok", "ok", "ok", "erro", "erro", "nao_encontrado", "OK"]
START = datetime(2026, 1, 5)


def write(output_dir, schema_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write ``tables`` as Parquet, using the schemas of the matching tables in ``schema_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            f"{output_dir}/{name}.parquet",
            row_group_size=100,
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLE_NAMES}


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def skewed(self, values):
        """Return the first value with probability 1/3; otherwise sample uniformly."""
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def with_copies(self, rows):
        return rows + self.random.sample(rows, len(rows) // 8) + rows[:1] * 20

    def owner(self):
        key = self.skewed(KEYS)
        formatted = f"{key[:2]}.{key[2:8]}/{key[8:12]}-{key[12:]}"
        return self.pick(
            [key] * 6
            + [formatted, key[3:], key + "0", key[:13] + "９", "ISENTO", "", None]
        )

    def works(self):
        return self.with_copies(
            [
                {
                    "work_id": self.skewed(WORK_IDS),
                    "registered_on": self.pick(DATES + DATES[:6] * 3),
                    "owner_id": self.owner(),
                    "owner_name": self.pick(FIRM_NAMES),
                    "work_name": self.pick(TEXTS),
                    "linked_work_id": self.pick(
                        [
                            None,
                            None,
                            None,
                            self.pick(WORK_IDS),
                            self.pick(WORK_IDS),
                            "gone",
                        ]
                    ),
                    "municipality": self.skewed(TEXTS),
                    "uf": self.skewed(["SP", "sp", "", None]),
                    "total_area": self.pick(AMOUNTS),
                    "situation": self.pick(
                        ["ATIVA", "ATIVA", "ENCERRADA", "SUSPENSA", "cr\r", None, None]
                    ),
                }
                for _ in range(400)
            ]
        )

    def work_areas(self):
        return [
            {
                "load_ord": load_ord,
                "work_id": self.skewed(WORK_IDS[5:] + ["unknown"]),
                "category": self.pick(["Obra nova", "", None]),
                "purpose": self.pick(["Casa", "Comercial", None]),
                "material": self.pick(TEXTS),
                "area": self.pick(AMOUNTS),
            }
            for load_ord in self.random.sample(range(-50, 5000), 350)
        ]

    def companies(self):
        return [
            {
                "cnpj": key,
                "razao_social": self.pick(FIRM_NAMES),
                "capital_social": self.pick(
                    [0.0, -0.0, 1500.5, float("inf"), float("nan")]
                ),
                "uf": self.pick(["SP", "RJ", None]),
                "porte": self.pick(["MICRO", "DEMAIS", None]),
                "data_abertura": self.pick([date(1, 1, 1), date(2020, 1, 1), None]),
                "data_consulta": self.pick(
                    [
                        datetime(2025, 7, 1),
                        datetime(2025, 6, 30, 23, 59),
                        datetime(2026, 3, 1),
                    ]
                ),
                "status_consulta": self.pick(STATUSES),
            }
            for key in self.random.sample(KEYS, 30) + ["123", ""]
        ]

    def partner(self):
        return {
            "nome_socio": self.skewed(PEOPLE),
            "cnpj_cpf_do_socio": self.pick(
                [
                    "***000001**",
                    f"***{self.random.randrange(40):06d}**",
                    self.pick(KEYS),
                    "9" * 14,
                    KEYS[1] + "\n",
                    None,
                ]
            ),
            "qualificacao_socio": self.pick(["Sócio", "", None]),
        }

    def partners(self):
        entry_dates = [date(2021, 3, 4), date(2021, 3, 5), date(2020, 1, 1), None]
        keys = KEYS + ["123"]
        return self.with_copies(
            [
                {
                    "cnpj": self.skewed(keys),
                    **self.partner(),
                    "data_entrada_sociedade": self.pick(entry_dates),
                }
                for _ in range(110)
            ]
        )

    def body(self):
        partners = [
            {**self.partner(), "data_entrada_sociedade": self.pick(DATES + [5])}
            for _ in range(3)
        ]
        fields = {
            "cnpj": "another",
            "razao_social": self.pick(FIRM_NAMES),
            "Razao_Social": "other case",
            "capital_social": self.pick(NUMBERS + [12, 1500.5, 1e22, True, [1]]),
            "numero": self.pick([7, -12345678901234, "s/n", None]),
            "cep": self.pick(["01310-100", 1310100, "n/a", "", None]),
            "ddd_telefone_1": self.pick(["(11) 5555-0100", " "]),
            "data_inicio_atividade": self.pick(DATES + [20200101]),
            "qsa": self.pick(
                [
                    partners,
                    partners + partners[:1] + [{}, 7, None, "x", partners],
                    [],
                    None,
                    3,
                    {"nome_socio": "X"},
                ]
            ),
            "observação.x": self.pick([{"qsa": partners}, "null", 1.5, False]),
        }
        text = json.dumps(
            {
                name: value
                for name, value in fields.items()
                if self.random.random() < 0.85
            }
        )
        malformed = [
            text + " x",
            text + "]",
            text + text,
            text[:-1],
            f"[{text}]",
            "{'a': 1}",
            "null",
            "7",
            "",
            None,
        ]
        return self.pick([text] * 12 + [f"\n {text}\t", "{}"] * 2 + malformed)

    def lookup_responses(self):
        calls = [
            (key, pass_no, attempt)
            for key in KEYS[:-3] + ["123", ""]
            for pass_no in (0, 1, 2, 3, 6)
            for attempt in range(self.pick([2, 4, 5, 12]))
            if self.random.random() < 0.9
        ]
        statuses = [
            200,
            200,
            200,
            404,
            403,
            501,
            429,
            429,
            429,
            500,
            502,
            503,
            504,
            None,
        ]
        return self.with_copies(
            [
                {
                    "cnpj": key,
                    "pass_no": pass_no,
                    "attempt": attempt,
                    "responded_at": START
                    + timedelta(
                        minutes=self.random.randrange(400),
                        microseconds=self.pick([0, 1, -1]),
                    ),
                    "latency_ms": self.pick([None, 0, 250, 2**31 - 1]),
                    "http_status": (
                        503
                        if key in KEYS[4:8]
                        else self.pick(statuses + [200] * 8 * (pass_no == 1))
                    ),
                    "retry_after": self.pick(
                        ["0", "7", "007", "9" * 30, "1.5", "-1", "٣", "7\n", "", None]
                    ),
                    "body": self.body(),
                }
                for key, pass_no, attempt in calls
            ]
        )

    def incoming_companies(self):
        return [
            {
                "row_no": row_no,
                "batch_no": self.random.randrange(-1, 6),
                "cnpj": self.skewed(KEYS),
                "razao_social": self.pick(TEXTS),
                "capital_social": self.pick(NUMBERS),
                "data_abertura": self.pick(DATES),
                "data_consulta": self.pick(TIMESTAMPS),
                "status_consulta": self.pick(STATUSES),
            }
            for row_no in range(-3, 120)
        ]

    def incoming_partners(self):
        return self.with_copies(
            [
                {
                    "batch_no": self.random.randrange(-1, 7),
                    "cnpj": self.skewed(KEYS),
                    **self.partner(),
                    "data_entrada_sociedade": self.pick(DATES),
                }
                for _ in range(200)
            ]
        )

    def csv(self, columns: dict, corruption_rate: float) -> bytes:
        delimiter = self.pick(",;\t|")
        line_end = self.pick(["\n", "\r\n", "\n\n"])
        names = self.random.sample(
            list(columns), len(columns) - self.pick([0] * 9 + [1])
        )
        names += self.pick([[], [], ["Nota"], ["Obra"], ["", ""], ["a,b\n;;;;;;;"]])
        records = [
            [columns.get(name, lambda: self.pick(TEXTS))() for name in names]
            for _ in range(self.pick([0, 2, 9]))
        ]

        def format_field(value):
            value = value or ""
            quoted = self.random.random() < 0.2 or any(
                char in value for char in f'"\n{delimiter}'
            )
            return '"' + value.replace('"', '""') + '"' if quoted else value

        text = self.pick(["", "", "\r\n"]) + line_end.join(
            delimiter.join(map(format_field, row)) for row in [names, *records]
        )
        text += self.pick(["", line_end])
        if self.random.random() < corruption_rate:
            text = self.pick(
                [
                    "",
                    "\n\n",
                    text + '\n"open',
                    text + "\nshort",
                    '"a"b' + text,
                    text + '\nx"y"' + delimiter,
                ]
            )
        bom, codec = self.pick(
            [
                ("", "utf-8"),
                ("\ufeff", "utf-8"),
                ("\ufeff", "utf-16-le"),
                ("\ufeff", "utf-16-be"),
                ("", "cp1252"),
            ]
        )
        return (
            (bom + text)
            .encode(codec, "replace")
            .replace(b"?", self.pick([b"?", b"\x80", b"\x81"]))
        )

    def area_columns(self):
        return {
            "Obra": lambda: self.pick(WORK_IDS[65:]),
            "Metragem": lambda: self.pick(AMOUNTS),
        }

    def landed_csvs(self):
        edge_cases = [
            b"\xff\xfea\x00\n\x00\x00\xd8b\x00c",
            b"\xef\xbb\xbfa\n\xe9",
            b"\xef\xbb\xbf" * 2 + b'a\n""',
            b"a\nb\xc3",
        ]
        contents = (
            [self.csv(self.area_columns(), 0.2) for _ in range(70)]
            + edge_cases
            + [b"\xef\xbb\xbf", b"\xfe\xff"]
        )
        return [
            {
                "file_id": n,
                "file_name": "a.csv",
                "landed_at": START - timedelta(days=n % 3),
                "content": content,
            }
            for n, content in enumerate(contents)
        ]

    def archive(self):
        works = {
            "Obra": lambda: self.pick(WORK_IDS[65:]),
            "Data de registro": lambda: self.pick(DATES[:8]),
        }
        members = [
            (
                self.pick(["obras.csv", "a\\ÓBRAS.CSV"]),
                self.csv({**works, "NI do responsável": self.owner}, 0.05),
            ),
            (
                self.pick(["obras_areas.csv", "../Obras - Áreas.csv"]),
                self.csv(self.area_columns(), 0.05),
            ),
        ]
        extras = [
            ("d.csv/", ""),
            ("x.txt", ""),
            ("2ª via.v1.csv", "a\n1"),
            ("a／b.csv", "a"),
            ("--.csv", "a"),
            members[0],
        ]
        valid_zip = zip_bytes(
            *self.random.sample(members, self.pick([1, 2, 2, 2])),
            *self.random.sample(extras, self.pick([0, 1])),
        )
        invalid_zips = [
            None,
            b"",
            b"<html>",
            valid_zip[:-9],
            zip_bytes(),
            *(
                corrupt_archive(valid_zip, part)
                for part in ("flags", "checksum", "size")
            ),
        ]
        return self.pick([valid_zip] * 20 + invalid_zips)

    def landed_archives(self):
        contents = [self.archive() for _ in range(80)]
        return [
            {
                "archive_id": archive_id,
                "feed_id": self.skewed(range(14)),
                "landed_at": START - timedelta(days=self.random.randrange(6)),
                "announced_bytes": self.pick(
                    [None, 0] + [len(content or b"")] * 12 + [5, 2**21]
                ),
                "content": content,
            }
            for archive_id, content in enumerate(contents)
        ]

"""Generate small exported tables that cover the edge cases their schemas allow.

All data is synthetic: the names, addresses, tax ids and comments, and the deliberately
corrupted JSON. Values have low cardinality, so ties, duplicates and nulls are common. Keys are
skewed: one survey, store, customer and operator each account for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from survey_lake.model import PARENT_KEY_MAPPING, REVISIONS_SCHEMA, SURVEYS_SCHEMA
from survey_lake.sources.tables import SCHEMAS

START = datetime(2023, 12, 20, tzinfo=UTC)

MOTIVES = [
    "Preço alto",
    " preço ALTO ",
    "Fila",
    "Cor, tamanho ou modelo",
    "Cor",
    "null",
    "",
    None,
    "a,",
    "Frete",
]
WORDS = [
    "ótimo",
    "ÓTIMO",
    "ótimo",
    "péssimo",
    "fila",
    "preço",
    "não",
    "ok",
    "😀",
    "a\nb",
    '"aspas"',
    "ﬁm",
    "x1yzw",
]
UNREADABLE_TIMES = [
    "",
    "sem data",
    "31/01/2024 10:00:00",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "10:00:00",
]
MALFORMED_LINES = [
    "",
    "  ",
    "<html>",
    '{"id": 1',
    "[1]",
    "null",
    "7",
    '{"id":1} x',
    '{"id":1}{"id":2}',
    "{'id':1}",
    "{}",
]


class RowGenerator:
    """Seeded random row generator for each table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value, probability=0.9):
        return value if self.random.random() < probability else None

    def key(self, max_key: int):
        return self.maybe(
            1 if self.random.random() < 1 / 3 else self.random.randint(-2, max_key),
            0.95,
        )

    def time(self, days: int = 150) -> datetime:
        day_offset = timedelta(
            days=self.pick(0, 1, 12, 60, 72, 103, self.random.randrange(days))
        )
        time_offset = timedelta(
            hours=self.pick(0, 0, 0, 3, 24), minutes=self.pick(0, 0, 10, 20, 30, 61)
        )
        return (
            START
            + day_offset
            + time_offset
            + timedelta(microseconds=self.pick(0, 0, 0, -1, 1))
        )

    def time_text(self, timestamp: datetime | None = None) -> str | None:
        timestamp = timestamp or self.time()
        naive = timestamp.replace(tzinfo=None)
        iso_variants = [
            naive.isoformat(" "),
            f" {naive.isoformat()}Z ",
            f"{(naive - timedelta(hours=3)).isoformat()}-03:00",
        ]
        return self.maybe(
            self.pick(
                *iso_variants * 4, str(naive.date()), self.pick(*UNREADABLE_TIMES)
            ),
            0.95,
        )

    def batch(self) -> datetime:
        return START + timedelta(
            days=self.pick(13, 13, 14, 17, 43, 102, 103, 135, 150),
            hours=self.pick(0, 6),
        )

    def comment(self) -> str | None:
        return self.maybe(
            self.pick(
                " ", ", ".join(self.random.choices(WORDS, k=self.random.randrange(5)))
            ),
            0.8,
        )

    def motives(self) -> list | None:
        return self.maybe(self.random.choices(MOTIVES, k=self.random.randrange(5)), 0.8)

    def described(self) -> list | None:
        motives = self.motives()
        return motives and [self.maybe({"description": motive}) for motive in motives]

    def change(self, *values) -> dict | None:
        return self.maybe(
            {
                "new": self.maybe(self.pick(*values)),
                "old": self.maybe(self.pick(*values)),
            },
            0.7,
        )

    def revision(self) -> dict | None:
        history = {
            "comment": self.change("a", "A", ""),
            "commentType": self.change("elogio", " Elogio", "dúvida", ""),
            "motives": self.maybe(
                {"negative": self.described(), "positive": self.motives()}, 0.3
            ),
            "rating": self.change("0", "3", "7", "10", "07", "", "n/d", "11"),
            "reversed": self.change("true", "false", "True"),
        }
        operator = self.pick("robô", " ROBÔ ", "ana", "bia", " ", None)
        return self.maybe(
            {
                "callOperator": operator,
                "dateTime": self.time_text(),
                "history": self.maybe(history),
            }
        )

    def document(self) -> dict:
        survey_id = self.key(260)
        customer_id = self.key(60)
        revisions = [self.revision() for _ in range(self.pick(0, 0, 1, 2, 4))]
        rating = {
            "comment": self.comment(),
            "dateTime": self.time_text(),
            "lastUpdate": self.time_text(
                START + timedelta(days=self.pick(20, 20, 80, (survey_id or 0) % 90))
            ),
            "motives": self.maybe(
                {"negative": self.described(), "positive": self.described()}
            ),
            "source": self.pick("email", " Email", "sms", "", None),
            "value": self.maybe(self.pick(*range(11), 10, 10, -1, 99)),
        }
        customer = {
            "cpf": self.pick(
                None, None, 0, -5, 10**11, 77, self.random.randrange(1, 4000)
            ),
            "email": self.pick(
                None,
                None,
                "none",
                " A@example.com",
                f"u{self.random.randrange(4000)}@example.com",
            ),
            "id": customer_id,
            "name": self.pick(None, " ", " Ana ", "Bia"),
            "phone": self.pick(
                None, None, "000", "(00) 1", f"0-{self.random.randrange(4000)}"
            ),
        }
        return {
            "amount": self.maybe(
                self.pick(-5, 0, 10, 10, 10, 2**62, self.random.randrange(500)), 0.8
            ),
            "customer": self.maybe(customer),
            "datalog": self.time_text(self.batch()),
            "employee": self.maybe(
                {"externalId": self.pick("01", None), "id": self.key(5), "name": "Caio"}
            ),
            "externalId": self.pick(None, 1),
            "extras": self.maybe(
                {"description": self.comment(), "mes": self.pick(1, None)}, 0.5
            ),
            "id": survey_id,
            "journey": self.pick("Loja", " loja", "Entrega", "a:b", "", None),
            "rating": self.maybe(rating, 0.95),
            "reversed": self.pick(True, False, False, None),
            "revisions": self.maybe(revisions + revisions[: self.pick(0, 0, 1)]),
            "store": self.maybe(
                {
                    "externalId": 5,
                    "id": self.key(6),
                    "name": self.pick("Sul", " sul", "Norte", " ", None),
                }
            ),
            "timestamp": self.time_text(),
            "transactionId": self.key(150),
            "type": self.pick("venda", "VENDA", "serviço", None),
        }

    def dirty(self, document: dict) -> dict:
        """Return the document with random type mismatches and unknown fields injected."""
        rating = document["rating"] or {}
        corruptions = [
            {"amount": self.pick(100.0, 12.5, "7", 10**25, True)},
            {"id": self.pick("5", 5.0, [5])},
            {"reversed": self.pick("true", 1)},
            {"extras": self.pick([{"mes": 1}], "text", '{"new":1}', 3)},
            {"journey": self.pick(7, True, {"a": [1]})},
            {"timestamp": 2024},
            {
                "rating": rating
                | {"value": self.pick("9", 9.0, {}), "effort": self.pick(3, "3", None)}
            },
            {
                "rating": rating
                | {
                    "motives": {
                        "negative": ["Fila", {"description": 5, "weight": 1}, [], 3]
                    }
                }
            },
            {
                "revisions": [
                    5,
                    {
                        "callOperator": "ana",
                        "note": "x",
                        "history": {"motives": {"negative": [1], "positive": [2]}},
                    },
                ]
            },
            {"revisions": self.pick({"callOperator": "ana"}, "none")},
            {
                "channel": self.pick("app", 3, None),
                "tags": self.pick([], ["a", None], [[{"deep": 1}]]),
            },
            {
                "ID": 3,
                "customer": {"id": 2, "phone": 5511, "cpf": "0123", "Email": "x"},
            },
        ]
        for corruption in self.random.sample(corruptions, self.pick(0, 0, 1, 2)):
            document = document | corruption
        return document

    def json_text(self, value) -> str:
        return json.dumps(
            value,
            ensure_ascii=self.pick(True, False),
            separators=self.pick((",", ":"), (", ", ": ")),
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def delivery(self) -> dict:
        document = self.document()
        rating = document["rating"] or {}
        customer = document["customer"] or {}

        def generate_motives_string() -> str | None:
            motives = self.motives()
            text = (
                motives is not None
                and "[" + ", ".join("null" if m is None else m for m in motives) + "]"
            )
            return self.pick(*[text or None] * 9, "Fila", "[")

        return {name: document.get(name) for name in SURVEYS_SCHEMA.names} | {
            **{f"customer_{name}": value for name, value in customer.items()},
            **{
                f"rating_{name}": rating.get(name)
                for name in ("comment", "source", "value")
            },
            "datalog": self.maybe(self.batch(), 0.95),
            "timestamp": self.maybe(self.time()),
            "store_id": self.key(6),
            "store_name": (document["store"] or {}).get("name"),
            "employee_id": self.key(5),
            "rating_dateTime": self.maybe(self.time()),
            "rating_lastUpdate": self.maybe(
                START
                + timedelta(days=self.pick(20, 20, 80, (document["id"] or 0) % 90))
            ),
            "rating_motives_negative_description": generate_motives_string(),
            "rating_motives_positive_description": generate_motives_string(),
        }

    def raw_revision(self, delivery: dict) -> dict:
        revision = self.revision() or {}
        history = revision.get("history") or {}
        history_fields = {
            f"revisions_history_{field}_{side}": (history.get(field) or {}).get(side)
            for field in ("comment", "commentType", "rating", "reversed")
            for side in ("new", "old")
        }
        parent_key = {
            name: self.maybe(delivery[parent_col], 0.98)
            for name, parent_col in PARENT_KEY_MAPPING.items()
        }
        audit_fields = {
            "revisions_callOperator": revision.get("callOperator"),
            "revisions_dateTime": revision.get("dateTime"),
        }
        return (
            dict.fromkeys(REVISIONS_SCHEMA.names)
            | parent_key
            | audit_fields
            | history_fields
        )

    def responses(self, feed_id: int, day: date) -> list[dict]:
        n_pages = self.pick(*[0, 1, 1, 2] * 12, 23, 24)
        malformed_bodies = [
            '{"records": null}',
            '{"records": [',
            "[]",
            '{"records": [1]}',
            '{"records": [null, {}]}',
            '{"a": 1}',
            None,
        ]
        rows = []
        for page in range(1, n_pages + self.pick(2, 2, 2, 3)):
            page_size = 0 if page == n_pages + 1 else self.pick(1, 2)
            records = [
                self.dirty(self.document()) if n_pages < 5 else {}
                for _ in range(page_size)
            ]
            body = self.json_text(
                {
                    "records": [
                        {k: v for k, v in r.items() if k != "datalog"} for r in records
                    ]
                }
            )
            attempts = [(self.pick(500, None), '{"records": [{"id": 9}]}')] * self.pick(
                0, 0, 0, 1, 2
            )
            if self.random.random() < 0.99:
                attempts.append(
                    (
                        200,
                        (
                            body
                            if self.random.random() < 0.98
                            else self.pick(*malformed_bodies)
                        ),
                    )
                )
                attempts += [(200, '{"records": [{"id": 8}]}')] * self.pick(0, 0, 0, 1)
            for attempt, (status, text) in enumerate(attempts, 1):
                rows.append(
                    {
                        "feed_id": feed_id,
                        "day": day,
                        "page": page,
                        "attempt": attempt,
                        "status": status,
                        "body": text,
                    }
                )
        return rows

    def tables(self) -> dict[str, list[dict]]:
        deliveries = self.with_copies(
            [self.delivery() for _ in range(900)]
            + [dict.fromkeys(SURVEYS_SCHEMA.names)] * 2
        )
        lines = [self.json_text(self.dirty(self.document())) for _ in range(400)]
        lines += MALFORMED_LINES + [
            line[: self.random.randrange(len(line))] for line in lines[:20]
        ]
        cursor_contents = [
            None,
            "",
            "x",
            "2024-13-01",
            " 2024-10-01",
            "\n2024-10-01",
            "2024-10-11",
            "2024-02-26\n",
            '"a|\r\n\\N" ',
            "\\N",
        ]
        cursor_contents += [
            "2024-10-03|manual\n",
            "2024-10-04\r\n2024-09-01",
            "2024-10-10",
        ]
        cursor_contents += [f"2024-10-0{self.pick(1, 1, 4, 5, 9)}" for _ in range(17)]
        run_times = [
            datetime(2024, 10, 10, *time_parts, tzinfo=UTC)
            for time_parts in ((2, 59, 59, 999_900), (3, 0, 0), (6, 1, 2, 345_678))
        ]
        responses = [
            row
            for feed_id in range(32)
            for day in range(1, 11)
            for row in self.responses(feed_id, date(2024, 10, day))
        ]
        documents = self.with_copies([self.document() for _ in range(700)] + [{}])
        return {
            "raw_surveys": deliveries,
            "raw_revisions": self.with_copies(
                [self.raw_revision(self.pick(*deliveries)) for _ in range(900)]
            ),
            "survey_docs": [
                {"delivery_id": n} | document for n, document in enumerate(documents)
            ],
            "landing_lines": [
                {"line_id": n, "file_name": f"batch-{self.key(3)}.json", "line": line}
                for n, line in enumerate(self.with_copies(lines))
            ],
            "feed_cursors": [
                {
                    "feed_id": feed_id,
                    "content": content,
                    "run_at": self.pick(*run_times),
                }
                for feed_id, content in enumerate(cursor_contents)
            ],
            "api_pages": [{"response_id": n} | row for n, row in enumerate(responses)],
        }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet and return the directory. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)

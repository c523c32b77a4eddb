"""Small input tables in which nearly every row is an edge case.

All names, addresses, invoices and corrupted documents here are synthetic test data.
"""

import csv
import io
import itertools
import json
import random
import zlib
from datetime import timedelta
from xml.sax.saxutils import escape

from tableferry.plans.csv_loads import DROP_TABLE_KEYS
from tableferry.sources.tables import INPUT_SCHEMAS
from tests.support import utc_datetime, write_rows

TEXTS = (
    *(
        "",
        " padded ",
        "Plain",
        "plain",
        "null",
        "7",
        "1.50",
        "true",
        "{}",
        "[x",
        "long " * 40,
    ),
    *("Zoë \U0001f33f", 'say "hi", \\uD83C', "two\r\nlines\t", "${env:HOME}'`"),
)
KEYS = ("a", "A", "b", " b", "", "5", "é", "\U0001f33f", "\uff5e", "c", "d", "e")
TIMESTAMPS = (
    *(
        "2024-03-05T07:08:09Z",
        "2024-03-05T12:38:09+05:30",
        "2024-12-30T17:00:00-07:00",
        "2024-06-01T00:00:00Z",
    ),
    *(
        "2024-12-31T00:00:00.000001Z",
        "2025-01-02T03:04:05.678+0000",
        "2024-12-31T00:00:00Z",
    ),
    *(
        "2024-02-30T00:00:00Z",
        "2024-03-05T07:08:09",
        "2024-03-05T25:00:00Z",
        "2024-03-05T07:08:09Z\n",
        "",
        "n/a",
    ),
)
DATES = (
    "2024-12-17",
    "2024-12-16",
    "2025-01-01",
    "2025-01-02",
    "2024-12-20",
    "2024-13-40",
    "2024-1-2",
    "",
)
COMPACT_DATES = (
    "20240701",
    "20240630",
    "20241202",
    "20241201",
    "20250101",
    "20250102",
    "20240230",
    "2024071",
    "",
)
DECIMALS = (
    "1.005",
    "-1.005",
    "12",
    "+3.5",
    ".5",
    "0",
    "9999999999999.995",
    "1e3",
    "NaN",
    " 1",
    "",
    "1,5",
)
INTEGERS = (0, 1, -1, 40_000, 2**31, -(2**31), 2**53, 2**53 + 1)
NUMBERS = (
    *INTEGERS[:4],
    1.5,
    2.0,
    1e-05,
    0.6833125,
    -0.0000005,
    999999999.9999996,
    1e30,
)
SCALARS = (*INTEGERS, 2.5, 3.0, True, False, "7", "seven", "")
NON_OBJECT_PAYLOADS = (
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{'single': 1}",
    '{"a": 01}',
    "<html>",
)


class EdgeCaseTables:
    """Seeded test data generator with one method per input table, each returning that table's rows."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, *values):
        return None if self.random.random() < 0.12 else self.pick(*values)

    def some(self, factory, max_size=3):
        return [factory() for _ in range(self.random.randint(0, max_size))]

    def texts(self):
        return self.some(lambda: self.pick(*TEXTS))

    def record(self, **members):
        """Build a dict with shuffled fields, some null or missing. For a tuple value, pick one element at random."""
        field_names = [name for name in members if self.random.random() > 0.06]
        self.random.shuffle(field_names)
        values = {
            name: (
                self.pick(*members[name])
                if type(members[name]) is tuple
                else members[name]
            )
            for name in field_names
        }
        return {
            name: None if self.random.random() < 0.06 else value
            for name, value in values.items()
        }

    def records(self, max_size=3, **members):
        return self.some(lambda: self.record(**members), max_size)

    def document(self, value):
        """Serialize to JSON with random formatting, occasionally returning a malformed or non-object payload."""
        text = json.dumps(
            value, ensure_ascii=self.pick(True, False), indent=self.pick(None, None, 1)
        )
        return (
            self.pick(text[:-1], f"{text} junk", f"{text}]", *NON_OBJECT_PAYLOADS)
            if self.random.random() < 0.08
            else text
        )

    def redelivered(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def product_values(self):
        return (
            self.maybe(*TEXTS),
            self.maybe(*TEXTS),
            self.maybe(0.0, 1.25, -3.5),
            self.maybe(True, False),
        )

    def products(self):
        return [
            (
                key,
                *self.product_values(),
                self.pick(True, False),
                utc_datetime(2023, 1, 1),
            )
            for key in range(-3, 60, 2)
        ]

    def product_changes(self):
        rows = []
        for seq in range(-40, 560, 3):
            op = self.pick(
                *["upsert", "update", "update", "delete"] * 3, "checkpoint", "UPSERT"
            )
            set_columns = self.maybe(
                self.some(
                    lambda: self.maybe(
                        "product_name", "category", "price", "in_stock", "Price"
                    )
                )
            )
            run_no = self.pick(*[2 + (seq + 40) // 200] * 9, 3)
            key = self.maybe(
                7, self.random.randint(-3, 70), self.random.randint(-3, 70)
            )
            op = "truncate" if seq == 170 else op
            rows.append(
                (
                    seq,
                    run_no,
                    op,
                    key,
                    *self.product_values(),
                    set_columns,
                    utc_datetime(2024, 1, 1) + timedelta(hours=seq),
                )
            )
        return self.redelivered(rows)

    def inventory_snapshots(self):
        costs = (1.5, -0.5, float("nan"), float("inf"), -1e13, 9999999999999.998)
        rows = []
        for read_no in self.random.sample(range(1000), 220):
            month = self.random.randint(1, 6)
            product_id = None if month == 4 else self.maybe(*range(1, 14))
            values = (
                self.maybe(1, 1, -2),
                self.maybe(*costs),
                self.maybe(*costs),
                self.maybe(utc_datetime(2024, 1, 1)),
            )
            rows.append(
                (
                    read_no,
                    utc_datetime(2024, month, 1),
                    product_id,
                    self.maybe(1, 2, 3),
                    *values,
                )
            )
        return rows

    def customer_versions(self):
        boundaries = (
            utc_datetime(2024, 1, 1),
            utc_datetime(2024, 4, 1),
            utc_datetime(2024, 6, 1),
            utc_datetime(2024, 7, 1),
            utc_datetime(2024, 10, 1),
        )
        boundaries += (
            utc_datetime(1970, 1, 1),
            *(utc_datetime(2025, 1, 1) - timedelta(days=days) for days in (0, 1, 2, 5)),
        )
        rows = []
        for version_id in range(300):
            boundary = self.pick(*boundaries)
            updated_at = self.maybe(
                boundary - timedelta(seconds=self.pick(0, 0, 1, 1e-6, 7200, 7201))
            )
            visible_at = boundary + timedelta(
                seconds=self.pick(0, 0, -1.5, 1e-6, 90_000)
            )
            customer_id = self.pick(-1, 0, 1, 1000, 1001, 2**40, *range(19_930, 20_070))
            rows.append(
                (
                    version_id,
                    customer_id,
                    *(self.maybe(*TEXTS) for _ in range(3)),
                    updated_at,
                    visible_at,
                )
            )
        return self.redelivered(rows)

    def catalog_columns(self):
        names = (
            "id",
            "ID",
            "updated_at",
            "updatedAt",
            "Updated At",
            "a1B",
            "GrÖsse",
            " x--y ",
            "",
            "a,b",
        )
        types = (
            "bit",
            "BIGINT",
            "Money",
            "decimal",
            "NUMBER",
            "DECIMAL",
            "number",
            " int",
            "DATE",
            "image",
            "a:b,c",
        )
        return [
            (
                column_id,
                self.pick("one", "One"),
                self.pick("sqlserver", "sqlserver", "snowflake", "snowflake", "other"),
                self.pick("dbo", ""),
                self.pick(
                    "orders", "ORDERS", "Products", "SysLog", "orders ", "a", "b", "c"
                ),
                self.pick("BASE TABLE", "BASE TABLE", "VIEW"),
                self.pick(*names),
                self.random.randint(1, 4),
                self.maybe(*types),
                self.maybe(0, 1, 15, 38, 39),
                self.maybe(-1, 0, 2, 16),
                self.pick(None, None, None, 1, 2),
            )
            for column_id in self.random.sample(range(1000), 300)
        ]

    def sync_cursors(self):
        keys = [
            "profiles",
            *(
                f"records/{name}"
                for name in ("notes", "posts", "visits", "Parks", "", "a/b")
            ),
        ]
        for prefix in ("users_page", "users_scroll", "companies", "departments"):
            keys += [f"{prefix}/{scope}" for scope in KEYS[:7]]
        timestamps = (
            utc_datetime(2024, 3, 5, 7, 8, 9),
            utc_datetime(2024, 6, 1),
            utc_datetime(2025, 1, 2),
        )
        rows = [
            (
                key,
                self.maybe(*timestamps),
                self.maybe(5, 10**6),
                self.maybe("", "2", "gone"),
            )
            for key in keys
        ]
        return [*rows, ("records/retired", None, 5, None)]

    def user_profiles(self):
        return [
            (
                fetch_no,
                self.maybe(*KEYS, str(fetch_no), str(fetch_no)),
                self.maybe(self.record(title=TEXTS, given=TEXTS, family=TEXTS)),
                self.maybe(*TEXTS),
                self.maybe(30),
                self.maybe(
                    self.record(
                        street=self.record(house_no=(1, -2), road=TEXTS),
                        city=TEXTS,
                        postcode=TEXTS,
                    )
                ),
                self.maybe(self.record(uuid=TEXTS, username=TEXTS)),
                self.maybe(
                    self.some(
                        lambda: self.maybe(
                            self.record(order_id=KEYS[:5], amount=(1.5, 2.0, 1e-05))
                        )
                    )
                ),
            )
            for fetch_no in self.random.sample(range(-10, 500), 70)
        ]

    def api_responses(self):
        attempts = []
        for endpoint, scope, token, make_body in self.requests():
            for _ in range(self.pick(0, *[1] * 8, *[2] * 6)):
                status = self.pick(*[200] * 30, None, 429, 404, 503, 302)
                attempts.append(
                    (
                        endpoint,
                        scope,
                        token,
                        utc_datetime(2025, 1, 1),
                        status,
                        self.document(make_body()),
                    )
                )
        self.random.shuffle(attempts)
        return [(response_id, *attempt) for response_id, attempt in enumerate(attempts)]

    def requests(self):
        """Yield each request with a response body factory. Pagination links are random, so they can form cycles."""
        tokens = ("", "1", "2", "3", "4")
        next_tokens = (*tokens[1:] * 3, "")
        numbers = (0, 1, 1, 2, 3, 4)
        codes = (*KEYS, *(f"{code:05d}" for code in range(40)))
        urls = tuple(
            f"https://api.example/x/{suffix}"
            for suffix in ("1", "2/", "03//", "x", "", "9" * 19, "4", "5")
        )

        def make_users():
            details = dict.fromkeys(
                ("name", "email", "address", "company", "job", "ID"), TEXTS
            )
            return self.records(
                5, id=KEYS[:6], updatedAt=TIMESTAMPS, createdAt=TIMESTAMPS, **details
            )

        def make_contact():
            names = ("firstname", "company", "lastmodifieddate")
            properties = self.record(
                **{name: self.record(value=TEXTS) for name in names}
            )
            profiles = self.records(identities=self.records(type=TEXTS, value=TEXTS))
            return self.record(
                vid=INTEGERS, properties=properties, **{"identity-profiles": profiles}
            )

        def make_crm_page(offset_field, **members):
            return self.record(
                **members,
                **{"has-more": (True, True, True, False), offset_field: numbers},
            )

        def make_resource():
            return self.record(name=TEXTS, url=urls)

        def make_creature():
            return self.record(
                id=(1, 2, 3),
                species=make_resource(),
                types=self.some(
                    lambda: self.record(slot=numbers, type=make_resource())
                ),
                abilities=self.some(
                    lambda: self.record(
                        slot=numbers, is_hidden=True, ability=make_resource()
                    )
                ),
                stats=self.some(
                    lambda: self.record(
                        base_stat=numbers, effort=0, stat=make_resource()
                    )
                ),
            )

        def make_periods():
            return self.records(
                8,
                startTime=TIMESTAMPS,
                endTime=TIMESTAMPS,
                temperature=INTEGERS,
                shortForecast=TEXTS,
            )

        def make_prices():
            dates = tuple(f"{day}T00:00:00+0000" for day in DATES) + DATES
            return self.records(
                symbol=KEYS[:3],
                date=dates,
                open=NUMBERS,
                close=NUMBERS,
                volume=INTEGERS,
            )

        def make_list_response(**members):
            return self.record(
                data=self.records(
                    6, updatedAt=TIMESTAMPS, department_name=TEXTS, **members
                )
            )

        def make_places():
            return self.records(
                6, latitude=tokens, longitude=tokens, **{"place name": TEXTS}
            )

        def make_items():
            return self.records(
                url=urls, name=TEXTS, edited=TIMESTAMPS, links=self.texts()
            )

        page_factories = {
            "users_offset": lambda: self.record(
                data=make_users(), offset=(0, 0, 1, -1), total=(9, 9, 3)
            ),
            "users_page": lambda: self.record(
                data=make_users(), page=numbers, total_pages=(9, 9, 3)
            ),
            "users_link": lambda: self.record(
                data=make_users(), next_page_url=next_tokens
            ),
            "users_scroll": lambda: self.record(
                data=make_users(), scroll_param=next_tokens
            ),
            "crm_contacts": lambda: make_crm_page(
                "vid-offset", contacts=self.some(make_contact)
            ),
            "crm_companies": lambda: make_crm_page(
                "offset", companies=self.records(companyId=INTEGERS)
            ),
            "collection_root": lambda: self.record(
                **dict.fromkeys(("ships", "Ships", "", "a/b é"), tokens[1:])
            ),
            "collection_page": lambda: self.record(
                next=next_tokens, results=make_items()
            ),
            "creature_list": lambda: self.record(results=self.records(url=urls[:-1])),
            "prices": lambda: self.record(data=make_prices()),
            "rates": lambda: self.records(
                date=DATES, base=KEYS, quote=KEYS[:2], rate=NUMBERS
            ),
        }
        for endpoint, make_body in page_factories.items():
            yield from (
                (endpoint, scope, token, make_body)
                for scope in codes
                for token in tokens
            )
        for token in tokens[:2]:
            for url in urls:
                yield "creature_detail", url, token, make_creature
            for grid in KEYS:
                yield "forecast", grid, token, lambda: {
                    "properties": self.record(periods=make_periods())
                }
            for point in itertools.product(tokens, tokens):
                yield "points", ",".join(point), token, lambda: {
                    "properties": self.record(forecast=KEYS)
                }
            for code in codes:
                yield "zip_places", code, token, lambda: self.record(
                    places=make_places()
                )
                yield "companies", code, token, lambda: make_list_response(
                    company_id=codes
                )
                yield "departments", code, token, lambda: make_list_response(
                    department_id=KEYS[:3], company_id=codes
                )

    def source_records(self):
        def make_registry():
            return self.record(
                brand_name=self.texts(),
                source=self.record(original=True, revision=INTEGERS),
            )

        def make_ingredients():
            return self.records(name=TEXTS, strength=TEXTS)

        def make_park_related_record():
            parks = self.records(parkCode=TEXTS, fullName=TEXTS)
            return self.record(
                id=KEYS, title=TEXTS, listingDescription=TEXTS, relatedParks=parks
            )

        ids = (*range(12), 2**40)
        record_factories = {
            "notes": lambda: self.record(
                message=TEXTS[:3], author=("", "a"), level=("x",), other=TEXTS
            ),
            "people": lambda: self.record(
                first_name=(*TEXTS, "\x7f\x01"), email=TEXTS[:2], updated_at=TIMESTAMPS
            ),
            "samples": lambda: self.record(
                id=ids,
                **dict.fromkeys(("flag", "small", "big"), SCALARS),
                **dict.fromkeys(("ratio", "score"), (*NUMBERS, 1e39, "1.5", True)),
                **dict.fromkeys(("markup", "label", "origin", "Origin"), TEXTS),
                amount=DECIMALS,
                day=DATES,
                local_time=TIMESTAMPS[7:],
                utc_time=TIMESTAMPS,
                blob=("", "AAECAw==", "AAECAw", "!!!!", "AAEC"),
                extra=self.record(text=TEXTS, number=NUMBERS),
                unused=None,
            ),
            "readings": lambda: self.record(
                id=ids,
                amount=(*SCALARS, "1e3", "01", "-0.5"),
                counter=INTEGERS,
                ratio=(*[1] * 9, 2**53, 2.5),
                serial=(*[1] * 9, 2**53 + 1, 2.5),
                active=(True, False),
                legacy=None,
                **{self.pick("Amount", "a.b`c", "", "_deleted", "ID", "cells"): (1, 2)},
            ),
            "posts": lambda: self.record(
                id=(*ids, "7", 2.5),
                userId=SCALARS,
                title=TEXTS,
                body=TEXTS,
                **self.pick({}, {}, {}, {"Title": None}),
            ),
            "visits": lambda: self.record(
                name=KEYS,
                timestamp=(
                    "2024/03/10 02:30:00",
                    "2024-03-05 07:08:09",
                    "2024-03-05 07:08:09 ",
                    "2024/02/30 07:08:09",
                ),
            ),
            "drug_ndc": lambda: self.record(
                product_id=KEYS,
                product_ndc=KEYS[3:5],
                listing_expiration_date=COMPACT_DATES,
                route=self.texts(),
                active_ingredients=make_ingredients(),
                registry=make_registry(),
                registry_source_revision="collides",
            ),
            "drug_event": lambda: self.record(
                safetyreportid=KEYS,
                receivedate=COMPACT_DATES,
                patient=self.record(
                    drug=self.records(product=TEXTS, route=self.texts())
                ),
                senders=self.records(
                    firm=TEXTS, office=self.record(region=TEXTS, floor=INTEGERS)
                ),
            ),
            "drug_label": lambda: self.record(
                id=KEYS[3:5], set_id=KEYS, effective_time=COMPACT_DATES, mixed=[{}, 1]
            ),
            "drug_enforcement": lambda: self.record(
                recall_number=KEYS, report_date=COMPACT_DATES, registry={}
            ),
            "food_recalls": lambda: self.record(
                event_id=KEYS,
                recalling_firm=TEXTS,
                report_date=COMPACT_DATES,
                states=self.texts(),
                lot_numbers=self.some(lambda: self.pick(*INTEGERS)),
                details=(
                    {},
                    self.record(reason=TEXTS[-5:], lots=INTEGERS, brand=TEXTS[-5:]),
                ),
            ),
            "tobacco_reports": lambda: self.record(
                report_id=ids,
                date_submitted=(*COMPACT_DATES, "04/07/2019", "4/7/2019", "02/30/2019"),
                nonuser_affected=TEXTS,
                reported_health_problems=self.texts(),
                **dict.fromkeys(
                    ("number_health_problems", "number_product_problems"), INTEGERS
                ),
            ),
            "vet_events": lambda: self.record(
                unique_aer_id_number=KEYS,
                animal=self.record(species=TEXTS, weight=self.record(min=NUMBERS)),
                drug=self.records(name=TEXTS, active_ingredients=make_ingredients()),
                reaction=self.records(term=TEXTS),
                outcome=self.texts(),
            ),
            "parks": lambda: self.record(
                id=KEYS,
                fullName=TEXTS,
                latitude=DECIMALS,
                longitude=DECIMALS,
                activities=self.records(name=TEXTS),
            ),
            "alerts": lambda: self.record(
                id=KEYS, parkCode=TEXTS, title=TEXTS, description=TEXTS
            ),
            "articles": make_park_related_record,
            "park_people": make_park_related_record,
            "Parks": make_park_related_record,
            "a/b é": dict,
            "": make_park_related_record,
        }
        timestamps = (
            utc_datetime(2024, 1, 1),
            utc_datetime(2024, 6, 1),
            utc_datetime(2024, 8, 1),
            utc_datetime(2025, 1, 1),
            utc_datetime(2025, 1, 2),
        )
        tables = self.random.choices(list(record_factories), k=700)
        return self.redelivered(
            [
                (
                    record_no,
                    self.pick(1, 2, 4),
                    table,
                    self.maybe(*timestamps),
                    self.document(record_factories[table]()),
                )
                for record_no, table in enumerate(tables)
            ]
        )

    def bucket_files(self):
        demographics = (
            '{"age_min": 25, "region": "N"}',
            '{"age_min": "25", "region": 1}',
            '{"age_min": 2.5}',
            "{}",
        )
        demographics += (
            ' {"age_min": 1}',
            '{"a": 1} {"b": 2}',
            '{"a": NaN}',
            '{"region": "x", "region": "y"}',
            "",
        )
        columns_by_path = {
            "export/{}/users.csv": {
                "id": KEYS,
                "name": TEXTS,
                "job": TEXTS,
                "updatedAt": TIMESTAMPS,
                "Name": TEXTS,
            },
            "bulk/{}/chunk-1.csv": {
                "has_id": KEYS,
                "name": TEXTS,
                "city": TEXTS,
                "created_at": TIMESTAMPS,
            },
            "drop/{}/campaigns.csv": {
                "campaign_id": KEYS,
                "target_demographics": demographics,
            },
            "drop/{}/orders.csv": {
                "order_id": KEYS,
                "total": TEXTS,
                "status": TEXTS,
                "": TEXTS,
                "row_key": TEXTS,
            },
            "drop/{}/tickets.csv": {DROP_TABLE_KEYS["tickets"]: KEYS},
            "drop/{}/old_orders.csv": {"order_id": KEYS},
            "drop/{}/orders.CSV": {"order_id": KEYS},
        }
        files = []
        for path, columns in columns_by_path.items():
            for directory in KEYS:
                header = list(self.record(**columns)) or ["other"]
                rows = [
                    [self.pick(*columns.get(name, TEXTS)) for name in header]
                    for _ in range(4)
                ]
                rows = [self.pick(*[row] * 8, row[1:], [*row, ""], []) for row in rows]
                buffer = io.StringIO()
                quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
                csv.writer(
                    buffer, lineterminator=self.pick("\n", "\r\n"), quoting=quoting
                ).writerows([header, *rows])
                data = buffer.getvalue().encode()
                content = self.pick(
                    *[data] * 6,
                    data.rstrip(b"\r\n"),
                    b"\xef\xbb\xbf" + data,
                    data + b"\xff",
                    b"",
                )
                files.append(
                    (
                        path.format(directory),
                        self.pick(utc_datetime(2024, 7, 1), utc_datetime(2024, 8, 1)),
                        content,
                    )
                )
        return files

    def invoice_files(self):
        dates = (
            "2024-03-05",
            "2024/02/30",
            "3/5/24",
            "13-5-99",
            "5/13/2024",
            "1/2/202",
            "0/1/2024",
            "31/31/2024",
        )
        dates += (
            "March 5, 2024",
            "MAY\u00a01\n2024",
            "sept 3 2024",
            "dec 06 2024",
            "0000-01-01",
        )
        amounts = (
            "1.234,56",
            "1,234.56 EUR",
            "1,234",
            "$5",
            "-7.",
            ". 9",
            "n/a",
            ",5",
            "12345 %",
        )
        values_by_labels = {
            ("INVOICE\nSerial No.", "Invoice Serial No.", "invoice no", "Serial No."): (
                "A.1",
                "a-2",
                "#3/4",
                "",
            ),
            (
                "Invoice date",
                "INVOICE\u00a0DATE",
                "Please pay until",
                "Due  date",
            ): dates,
            (
                "Total amount",
                "Totalamount",
                "Sub Total amount",
                "Total due",
                "Total discount",
            ): amounts,
            ("Taxable amount", "Tax rate", "total taxes", "Shipping"): amounts,
            ("Address", "Amount in words", "Code", "VAT code"): TEXTS,
            ("Email", "Phone"): (
                "someone@mail.example",
                "x@y",
                "+999 (1) 555-0100",
                "",
            ),
        }

        def make_line():
            labels = self.pick(*values_by_labels)
            text = (
                self.pick(*labels)
                + self.pick(": ", " ", ":", "", "\u2003")
                + self.pick(*values_by_labels[labels])
            )
            return (
                self.pick("", "\t\u00a0")
                + text
                + self.pick("\n", "\n", "\r\n", "\u2028", " ")
            )

        return [
            (
                f"scans/{file_no}{self.pick(*['.pdf'] * 9, '.PDF')}",
                self.pick(utc_datetime(2024, 7, 1), utc_datetime(2024, 8, 1)),
                self.maybe(
                    self.some(lambda: self.maybe("".join(self.some(make_line, 10))))
                ),
            )
            for file_no in range(150)
        ]

    def station_reports(self):
        timestamps = (
            "Tue, 9 Jan 2024 18:53:00 -0800",
            "Mon, 10 Jan 2024 02:53:00 +0000",
            "Fri, 01 Mar 2024 00:00:00 +0530",
        )
        values_by_field = {
            "station_id": KEYS,
            "observation_time_rfc822": (
                *timestamps * 3,
                "Fri, 30 Feb 2024 00:00:00 +0000",
                "soon",
            ),
            **dict.fromkeys(("location", "weather"), (*TEXTS, "<a> & b")),
            **dict.fromkeys(
                ("latitude", "temp_f", "wind_mph", "relative_humidity"),
                (*DECIMALS, "2147483648"),
            ),
        }
        rows = []
        for poll_no in range(120):
            fields = [
                *self.record(**values_by_field).items(),
                *self.pick({}, self.record(**values_by_field)).items(),
            ]
            children = "".join(
                f"<{name}>{escape(text or '')}</{name}>" for name, text in fields
            )
            root = self.pick(*["current_observation"] * 9, "html")
            body = f'<?xml version="1.0"?><{root}><image><location>logo</location></image>{children}</{root}>'
            response = self.maybe(*[body] * 9, body[:-3], f"{body}x")
            rows.append(
                (poll_no, self.pick(" b", "q1\t"), utc_datetime(2025, 1, 1), response)
            )
        return self.redelivered(rows)

    def pages(self):
        fragments = (
            "<p>",
            "<a\nhref='x'>",
            "<>",
            "<",
            ">",
            "\n",
            "\x1c",
            "\x85",
            "\u2029",
            "\u00a0",
            "&amp;",
            *TEXTS,
        )
        return [
            (
                page_id,
                "https://pages.example",
                self.maybe("".join(self.some(lambda: self.pick(*fragments), 20))),
            )
            for page_id in self.random.sample(range(-5, 200), 60)
        ]

    def record_repairs(self):
        def make_payload():
            return self.document(self.record(id=(*KEYS, 1, 2, 2.5), title=TEXTS))

        return [
            (repair_no, self.random.randint(-5, 900), make_payload())
            for repair_no in range(900)
        ]

    def run_responses(self):
        bounds = (
            None,
            None,
            utc_datetime(2024, 12, 31),
            utc_datetime(2024, 12, 31, 0, 0, 0, 1),
            utc_datetime(2025, 1, 2, 3, 4, 5, 678000),
        )
        attempts = [
            (
                run_no,
                endpoint,
                scope,
                bound,
                token,
                self.pick(*[200] * 6, None, 503),
                self.document(make_body()),
            )
            for endpoint, scope, token, make_body in self.requests()
            if endpoint.startswith("users_") and scope in KEYS
            for run_no in (1, 2, 5)
            for bound in bounds
        ]
        return [
            (response_id, *attempt)
            for response_id, attempt in enumerate(
                self.random.sample(attempts, len(attempts))
            )
        ]

    def pdf_files(self):
        strings = (
            b"(plain)",
            b"( two  words )",
            b"( )",
            rb"(Caf\351 \200\(a\) (b) \\)",
            b"<41 42 4>",
            b"(1 2 Td %)",
        )

        def make_content_stream():
            offsets = (
                b"%d %d" % (x, y)
                for x in (15, 65)
                for y in (15, 22, 45, 65, 300)
                if self.random.random() < 0.7
            )
            operations = [
                b"BT /F1 5 Tf -1.5 0.1 Td %s Td %s Tj ET"
                % (offset, self.pick(*strings))
                for offset in offsets
            ]
            row_positions = self.pick((), (10,), (40, 60), (10, 40, 60))
            operations += [
                b"%d %d 50 20 re S" % (x, y) for x in (10, 60) for y in row_positions
            ]
            return b"\n".join(self.random.sample(operations, len(operations)))

        files = []
        for file_no in range(40):
            content = build_simple_pdf(
                [
                    self.maybe(b"", *[make_content_stream()] * 5)
                    for _ in range(self.pick(1, 2, 3))
                ],
                file_no % 2,
            )
            content = self.pick(*[content] * 9, content[:-9], b"", b"<html>%%EOF")
            files.append(
                (
                    f"scans/{file_no}{self.pick(*['.pdf'] * 9, '.PDF')}",
                    utc_datetime(2024, 7, 1 + file_no % 3),
                    content,
                )
            )
        return files


def build_simple_pdf(content_streams, packed):
    """Build a PDF with a nested page tree and pages stored in reverse order. A None stream produces a corrupt page."""
    page_refs = [
        b"%d 0 R" % (4 + 2 * index) for index in reversed(range(len(content_streams)))
    ]
    kids_arrays = (b"3 0 R " + page_refs[-1], b" ".join(page_refs[:-1]))
    objects = [
        b"<< /Pages 2 0 R >>",
        *(b"<< /Kids [%s] >>" % kids for kids in kids_arrays),
    ]
    for stream in reversed(content_streams):
        data = (
            b"endobj damaged"
            if stream is None
            else zlib.compress(stream) if packed else stream
        )
        filter_entry = b"/Filter /FlateDecode" if packed or stream is None else b""
        objects.append(b"<< /Type /Page /Contents %d 0 R >>" % (len(objects) + 2))
        objects.append(
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(data), filter_entry, data)
        )
    return build_pdf_from_objects(objects)


def build_pdf_from_objects(objects):
    """Build a PDF from the given objects, numbered from 1. The first object is the document catalog."""
    content = b"%PDF-1.4\n"
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_no, body in enumerate(objects, 1):
        xref += b"%010d 00000 n \n" % len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_no, body)
    return (
        content
        + xref
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\r\n" % len(content)
    )


def write_edge_case_tables(data_dir, seed):
    """Write every input table to the data directory and return its path."""
    generator = EdgeCaseTables(seed)
    extra_tables = {"pdf_files", "record_repairs", "run_responses"}
    for name in sorted(INPUT_SCHEMAS, key=extra_tables.__contains__):
        write_rows(data_dir, name, getattr(generator, name)())
    return str(data_dir)

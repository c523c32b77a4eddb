"""Pure-Python reference implementations of jobs that are hard to express in SQL. Each is named after its job."""

import calendar
import codecs
import csv
import hashlib
import io
import json
import re
import zlib
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import groupby, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tableferry.plans import invoices
from tableferry.plans.csv_loads import DROP_TABLE_KEYS
from tableferry.plans.feed_nested import DRUG_KEYS
from tests.support import read_rows


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def parse_utc_timestamp(text):
    try:
        parsed = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo and "T" in text else None


def read_feed_objects(data_dir, *tables):
    """Yield (row, parsed payload) for feed records that are JSON objects, deduplicated and ordered by record_no."""
    rows = {row["record_no"]: row for row in read_rows(data_dir, "source_records")}
    for _, row in sorted(rows.items()):
        record = parse_strict_json(row["payload"])
        if isinstance(record, dict) and (row["table_name"] in tables or not tables):
            yield row, record


def hashed_key_sync(data_dir):
    people = {}
    for _, record in read_feed_objects(data_dir, "people"):
        fields = ("first_name", "last_name", "email", "updated_at")
        canonical_json = json.dumps(
            {name: record[name] for name in fields if name in record}, sort_keys=True
        )
        values = {name: record.get(name) for name in fields} | {
            "updated_at": parse_utc_timestamp(record.get("updated_at"))
        }
        people[canonical_json] = {
            "hash_id": hashlib.sha1(canonical_json.encode()).hexdigest(),
            **values,
        }
    return list(people.values())


def is_object_list(value):
    return isinstance(value, list) and {type(item) for item in value} == {dict}


def flatten_value(value, path=()):
    if isinstance(value, dict) or is_object_list(value):
        children = value.items() if isinstance(value, dict) else enumerate(value)
        return {
            name: leaf
            for key, child in children
            for name, leaf in flatten_value(child, (*path, str(key))).items()
        }
    return {} if value is None or value == [] else {"_".join(path): value}


def to_cell_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def get_latest_drug_records(data_dir):
    drugs = {}
    for row, record in read_feed_objects(data_dir, *DRUG_KEYS):
        table = row["table_name"]
        preferred_key, fallback_key = map(record.get, DRUG_KEYS[table])
        drugs[table, preferred_key or fallback_key or f"{table}_{row['record_no']}"] = (
            record
        )
    return drugs


def drug_flatten_sync(data_dir):
    return [
        {
            "table_name": table,
            "primary_key": key,
            "column_name": name,
            "cell": to_cell_text(value),
        }
        for (table, key), record in get_latest_drug_records(data_dir).items()
        for name, value in flatten_value(record).items()
    ]


def drug_child_table_sync(data_dir):
    return [
        {
            "child_table": f"{table}_{field}",
            "_parent_id": key,
            "_index": index,
            "column_name": name,
            "cell": to_cell_text(value),
            "sibling_count": len(children),
        }
        for (table, key), record in get_latest_drug_records(data_dir).items()
        for field, children in record.items()
        if is_object_list(children)
        for index, child in enumerate(children)
        for name, value in child.items()
        if value is not None
    ]


def vet_event_sync(data_dir):
    events = {
        record.get("unique_aer_id_number"): flatten_value(record)
        for _, record in read_feed_objects(data_dir, "vet_events")
    }
    string_columns = (
        "unique_aer_id_number receivedate animal_species drug_0_name drug_1_name "
        "drug_0_active_ingredients_0_name reaction_0_term outcome"
    ).split()
    return [
        {
            **{name: to_cell_text(values.get(name)) for name in string_columns},
            "animal_weight_min": (
                float(values["animal_weight_min"])
                if "animal_weight_min" in values
                else None
            ),
            "filled_columns": len(values),
        }
        for key, values in events.items()
        if key is not None
    ]


def read_csv_rows(data_dir, pattern):
    """Yield (object key, row number, fields) for well-formed rows in files matching the pattern, oldest file first."""
    files = read_rows(data_dir, "bucket_files")
    for file in sorted(
        files, key=lambda file: (file["last_modified"], file["object_key"])
    ):
        if not re.fullmatch(pattern, file["object_key"], re.DOTALL):
            continue
        try:
            text = file["content"].decode("utf-8-sig")
        except UnicodeDecodeError:
            continue
        rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        header = next(rows, [])
        for row_no, row in enumerate(rows, 1):
            if len(row) == len(header):
                yield file["object_key"], row_no, dict(zip(header, row))


def csv_export_sync(data_dir):
    users = {
        row["id"]: row
        for _, _, row in read_csv_rows(data_dir, r"export/.*\.csv")
        if row.get("id")
    }
    return [
        {
            name: row.get(name)
            for name in ("id", "name", "email", "address", "company", "job")
        }
        | {
            "updated_at": parse_utc_timestamp(row.get("updatedAt")),
            "created_at": parse_utc_timestamp(row.get("createdAt")),
        }
        for row in users.values()
    ]


def large_csv_sync(data_dir):
    rows = {
        row["has_id"]: row
        for _, _, row in read_csv_rows(data_dir, r"bulk/.*\.csv")
        if row.get("has_id")
    }
    return [
        {name: row.get(name) or None for name in ("has_id", "name", "city")}
        | {"created_at": parse_utc_timestamp(row.get("created_at"))}
        for row in rows.values()
    ]


def simulate_folder_syncs(*listings):
    """Return per-file reports for one incremental sync per listing, each a dict of path to (modified time, bytes)."""
    cursor, report, latest_file_by_key = datetime(1990, 1, 1, tzinfo=UTC), [], {}
    for run_no, listing in enumerate(listings, 1):
        new_files = sorted(
            (modified_at, path, data)
            for path, (modified_at, data) in listing.items()
            if modified_at > cursor and path.endswith(".csv")
        )
        for modified_at, path, data in new_files:
            table = path.rpartition("/")[2].removesuffix(".csv")
            key_column, text = table.removesuffix("s") + "_id", data.decode(
                "utf-8-sig", "surrogateescape"
            )
            header, *rows = list(
                filter(None, csv.reader(io.StringIO(text, newline="")))
            ) or [[]]
            errors = {
                "empty": not data,
                "invalid_utf8": re.search("[\udc80-\udcff]", text),
            }
            outcome = next(
                filter(errors.get, errors),
                "loaded" if key_column in header else "no_key_column",
            )
            cursor, rows = (modified_at, rows) if outcome == "loaded" else (cursor, [])
            keys = [
                row[header.index(key_column)]
                for row in rows
                if len(row) == len(header) and row[header.index(key_column)]
            ]
            file_report = {
                "run_no": run_no,
                "object_key": path,
                "table_name": table,
                "last_modified": modified_at,
            }
            counts = {
                "accepted_rows": len(keys),
                "rejected_rows": len(rows) - len(keys),
                "stored_rows": 0,
            }
            report.append(
                file_report | {"size_bytes": len(data), "outcome": outcome} | counts
            )
            latest_file_by_key |= {(table, key): report[-1] for key in keys}
    for file_report in latest_file_by_key.values():
        file_report["stored_rows"] += 1
    return report


def csv_folder_sync(data_dir):
    rows = {
        (table, row[key_column]): row
        for table, key_column in DROP_TABLE_KEYS.items()
        for _, _, row in read_csv_rows(data_dir, rf"drop/(.*/)?{table}\.csv")
        if row.get(key_column)
    }
    return [
        {"table_name": table, "row_key": key, "column_name": name, "cell": cell}
        for (table, key), row in rows.items()
        for name, cell in row.items()
    ]


def csv_json_cells(data_dir):
    cells = []
    for object_key, row_no, row in read_csv_rows(
        data_dir, r"drop/(.*/)?campaigns\.csv"
    ):
        if (text := row.get("target_demographics")) is None:
            continue
        parsed = (
            parse_strict_json(text)
            if text.startswith("{") and text.endswith("}")
            else None
        )
        age, region = map((parsed or {}).get, ("age_min", "region"))
        cells.append(
            {
                "object_key": object_key,
                "row_no": row_no,
                "raw_cell": text,
                "is_json": parsed is not None,
                "age_min": age if type(age) is int else None,
                "region": region if type(region) is str else None,
            }
        )
    return cells


def read_invoice_texts(data_dir):
    files = sorted(
        read_rows(data_dir, "invoice_files"),
        key=lambda file: (file["last_modified"], file["file_key"]),
    )
    for file in files:
        if file["file_key"].endswith(".pdf") and file["page_texts"] is not None:
            yield file, "\n".join(page or "" for page in file["page_texts"])


def found(text, patterns):
    return next(
        (
            match[1]
            for pattern in patterns
            if (match := re.search(pattern, text, re.IGNORECASE))
        ),
        None,
    )


def amount(text):
    *leading_groups, last_group = re.split(
        "[.,]", found(text or "", ["([0-9.,]+)"]) or ""
    )
    digits = "".join(leading_groups) + last_group
    return (
        float(f"{digits}e-{len(last_group) if leading_groups else 0}")
        if digits
        else None
    )


def extract_labelled_totals(text):
    totals = dict.fromkeys(invoices.TOTAL_LABELS)
    for line in reversed(text.splitlines()):
        for name, label in invoices.TOTAL_LABELS.items():
            if re.match(label, line.strip(), re.IGNORECASE):
                percent = found(line, ["([0-9]{1,3})"])
                value = (
                    (percent and int(percent)) if name == "tax_rate" else amount(line)
                )
                totals[name] = totals[name] if value is None else value
    return totals


def parse_invoice_date(text):
    if text is None:
        return None
    first, second, third = re.findall(r"\w+", text)
    months = {
        name[:length].lower(): number
        for number, name in enumerate(calendar.month_name)
        for length in (3, 9)
    }
    if first.isalpha():
        year = third
        month = months.get(first.lower(), 0)
        day = second
    elif len(first) == 4:
        year, month, day = first, second, third
    else:
        year = {2: f"20{third}", 3: 0, 4: third}[len(third)]
        month, day = (second, first) if int(first) > 12 else (first, second)
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def invoice_sync(data_dir):
    invoices_by_id = {}
    for file, text in read_invoice_texts(data_dir):
        total = extract_labelled_totals(text)["total_amount"]
        invoice_id = found(text, invoices.INVOICE_ID_PATTERNS)
        invoices_by_id[invoice_id] = {
            "invoice_id": invoice_id,
            "file_key": file["file_key"],
            "pages": len(file["page_texts"]),
            "total_amount": (
                amount(found(text, invoices.TOTAL_FALLBACK_PATTERNS))
                if total is None
                else total
            ),
        }
    return [invoice for invoice_id, invoice in invoices_by_id.items() if invoice_id]


def invoice_dates(data_dir):
    return [
        {"file_key": file["file_key"]}
        | {
            name: parse_invoice_date(found(text, patterns))
            for name, patterns in invoices.DATE_PATTERNS.items()
        }
        for file, text in read_invoice_texts(data_dir)
    ]


def invoice_contact_fields(data_dir):
    def extract_field(text, pattern):
        value = found(text, [pattern])
        return value and value.strip()

    return [
        {"file_key": file["file_key"]}
        | {
            name: extract_field(text, pattern)
            for name, pattern in invoices.CONTACT_PATTERNS.items()
        }
        for file, text in read_invoice_texts(data_dir)
    ]


def invoice_labelled_totals(data_dir):
    return [
        {"file_key": file["file_key"], **extract_labelled_totals(text)}
        for file, text in read_invoice_texts(data_dir)
    ]


def read_station_responses(data_dir):
    """Yield the fields of each valid XML response, deduplicated and ordered by poll_no."""
    reports = {row["poll_no"]: row for row in read_rows(data_dir, "station_reports")}
    for _, report in sorted(reports.items()):
        try:
            root = minidom.parseString(report["xml_body"] or "").documentElement
        except ExpatError:
            continue
        if root.tagName == "current_observation":
            fields = {}
            for child in root.childNodes:
                leading_nodes = takewhile(
                    lambda node: not isinstance(node, minidom.Element), child.childNodes
                )
                text = "".join(
                    node.data
                    for node in leading_nodes
                    if isinstance(node, minidom.Text)
                )
                fields.setdefault(child.nodeName, text.strip() or None)
            yield fields | {
                "station_id": fields.get("station_id")
                or report["station_code"].strip().upper()
            }


def decimal(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text or "")
        else None
    )


def integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text or "") and -(2**31) <= int(text) < 2**31
        else None
    )


def station_observation_sync(data_dir):
    observations = {}
    for response in read_station_responses(data_dir):
        try:
            local_time = datetime.strptime(
                response.get("observation_time_rfc822") or "",
                "%a, %d %b %Y %H:%M:%S %z",
            )
        except ValueError:
            continue
        observations[response["station_id"], local_time] = {
            "station_id": response["station_id"],
            "observed_at": local_time.astimezone(UTC),
            "weather": response.get("weather"),
            **{
                name: decimal(response.get(name))
                for name in ("temp_f", "wind_mph", "pressure_mb")
            },
            **{
                name: integer(response.get(name))
                for name in ("relative_humidity", "wind_degrees")
            },
            "wind_mph_raw": (
                response.get("wind_mph")
                if decimal(response.get("wind_mph")) is None
                else None
            ),
        }
    return list(observations.values())


def station_directory_sync(data_dir):
    stations = {}
    for response in read_station_responses(data_dir):
        stations[response["station_id"]] = {
            "station_id": response["station_id"],
            "location": response.get("location") or "Unknown",
            **{name: decimal(response.get(name)) for name in ("latitude", "longitude")},
            "replies": stations.get(response["station_id"], {}).get("replies", 0) + 1,
        }
    return list(stations.values())


def next_token(endpoint, body):
    offset = (body.get("offset") or 0) + len(body["data"])
    page = body.get("page") or 0
    return {
        "users_offset": offset < (body.get("total") or 0) and str(offset),
        "users_page": 0 < page < (body.get("total_pages") or 0) and str(page + 1),
        "users_link": body.get("next_page_url"),
    }[endpoint]


def simulate_paginated_syncs(data_dir, resumes):
    """Paginate each account in each run, either resuming from its failed page token or using its timestamp cursor."""
    responses = sorted(
        read_rows(data_dir, "run_responses"), key=lambda row: row["response_id"]
    )
    request_columns = ("run_no", "endpoint", "scope_id", "updated_since", "page_token")
    bodies = {
        tuple(map(row.get, request_columns)): parse_strict_json(row["body"])
        for row in responses
        if row["http_status"] == 200
    }
    paginated_endpoints = ("users_offset", "users_page", "users_link")
    accounts = {
        (row["endpoint"], row["scope_id"])
        for row in responses
        if row["endpoint"] in paginated_endpoints
    }
    users, resume_tokens, cursors = {}, {}, {}
    for run_no, account in sorted(
        {(row["run_no"], account) for row in responses for account in accounts}
    ):
        token, updated_since = (
            (resume_tokens.pop(account, ""), None)
            if resumes
            else ("", cursors.get(account))
        )
        seen_tokens = set()
        while token not in seen_tokens:
            seen_tokens.add(token)
            if not isinstance(
                body := bodies.get((run_no, *account, updated_since, token)), dict
            ):
                resume_tokens[account] = token
                break
            for user in (
                user for user in body.get("data") or () if user.get("id") is not None
            ):
                if updated_at := parse_utc_timestamp(user.get("updatedAt")):
                    cursors[account] = max(updated_at, cursors.get(account, updated_at))
                row = dict(zip(request_columns, (run_no, *account), strict=False))
                row |= {} if resumes else {"updated_since": updated_since}
                row |= {name: user.get(name) for name in ("id", "name", "email")}
                users[account, user["id"]] = row | {"updated_at": updated_at}
            if not (token := body.get("data") and next_token(account[0], body)):
                break
    return list(users.values())


def paged_resume_sync(data_dir):
    return simulate_paginated_syncs(data_dir, resumes=True)


def extract_pdf_content_streams(content):
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj\n", content))

    def resolve_reference(entries, name):
        match = re.search(rb"/%s (\d+)" % name, entries)
        return objects[match[1]] if match else b""

    def collect_streams(node):
        if kids := re.search(rb"/Kids \[(.*?)\]", node):
            return [
                stream
                for child_id in kids[1].split()[::3]
                for stream in collect_streams(objects[child_id])
            ]
        entries, _, data = resolve_reference(node, b"Contents").partition(b"stream\n")
        try:
            return [zlib.decompress(data) if b"/Filter" in entries else data]
        except zlib.error:
            return [b""]

    return collect_streams(
        resolve_reference(resolve_reference(content, b"Root"), b"Pages")
    )


def decode_pdf_string(token):
    if token.startswith(b"<"):
        digits = token[1:-1].replace(b" ", b"")
        return codecs.decode(digits + b"0" * (len(digits) % 2), "hex")
    return codecs.escape_decode(re.sub(rb"\\([()])|(\\.)", rb"\1\2", token[1:-1]))[0]


def parse_page_layout(content_stream):
    """Return cell text keyed by (table, row, column), with the full page text under (0, 0, 0)."""
    tokens = re.findall(rb"\((?:\\.|\([^()]*\)|[^\\()])*\)|<[^>]*>|\S+", content_stream)
    spans, boxes, x, y = [], [], 0, 0
    for index, token in enumerate(tokens):
        prev_token = tokens[index - 1]
        if token == b"BT":
            x, y = 0, 0
        elif token == b"Td":
            x = x + Decimal(tokens[index - 2].decode())
            y = y + Decimal(prev_token.decode())
        elif token == b"re":
            left, bottom, width, height = (
                Decimal(operand.decode()) for operand in tokens[index - 4 : index]
            )
            boxes.append((-bottom - height, left, -bottom, left + width))
        elif token == b"Tj":
            spans.append(
                (-y, x, decode_pdf_string(prev_token).decode("cp1252").split())
            )

    def join_spans(text_spans):
        lines = groupby(
            sorted(span for span in text_spans if span[2]), key=lambda span: span[0]
        )
        return "\n".join(
            " ".join(word for *_, words in line for word in words) for _, line in lines
        )

    text_by_cell, table_no, row_no, row_bottom = (
        {(0, 0, 0): join_spans(spans)},
        0,
        0,
        None,
    )
    for top, row in groupby(sorted(boxes), key=lambda box: box[0]):
        table_no, row_no = (
            (table_no, row_no + 1) if top == row_bottom else (table_no + 1, 1)
        )
        for column_no, (_, left, row_bottom, right) in enumerate(row, 1):
            cell_spans = [
                span
                for span in spans
                if top < span[0] < row_bottom and left < span[1] < right
            ]
            text_by_cell[table_no, row_no, column_no] = join_spans(cell_spans)
    return text_by_cell


def pdf_text_decode(data_dir):
    columns = ("file_key", "page_no", "table_no", "row_no", "column_no", "text")
    return [
        dict(zip(columns, (file["file_key"], page_no, *cell, text), strict=True))
        for file in read_rows(data_dir, "pdf_files")
        if file["file_key"].endswith(".pdf")
        and re.fullmatch(rb"(?s)%PDF-.*%%EOF\s*", file["content"])
        for page_no, content_stream in enumerate(
            extract_pdf_content_streams(file["content"]), 1
        )
        for cell, text in parse_page_layout(content_stream).items()
    ]

"""Naive pure-Python reference implementations used to verify the Spark file-reading queries."""

import hashlib
import json
import re
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

from platelens.functions.csv_text import NULL_MARKERS
from platelens.operators.fields import ALIASES, REQUIRED_FIELDS, FIELD_DEFAULTS
from platelens.settings import REPORT_TIME
from platelens.sources.published import PAGE_HEADERS
from tests.support import load

ISO_DATETIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
)


def fold(text):
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    return "".join(char for char in decomposed if not 0x300 <= ord(char) <= 0x36F)


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def instant(text):
    text = (text or "").strip(" ")
    try:
        if re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.ASCII):
            timestamp = datetime.strptime(text, "%m/%d/%Y")
        elif re.fullmatch(r"\d{4}/\d\d?/\d\d?", text, re.ASCII):
            timestamp = datetime.strptime(text, "%Y/%m/%d")
        elif re.fullmatch(ISO_DATETIME_PATTERN, text, re.ASCII):
            timestamp = datetime.fromisoformat(text)
        else:
            return None
    except ValueError:
        return None
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    if 1678 <= timestamp.year <= 2261 and abs(timestamp.utcoffset()) <= timedelta(
        hours=18
    ):
        return timestamp.astimezone(timezone.utc)
    return None


def number(text):
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if abs(float(text)) < 1e15 else None
    except ValueError:
        return None


def split_csv(text):
    """Parse CSV character by character and return the records and whether the quoting is valid."""
    text = (text or "").removeprefix("\ufeff")
    records, cells, state, is_valid, pos = [], [], "start", True, 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state != "quoted" and (char == "\n" or pair == "\r\n"):
            pos += char == "\r"
            records.append(cells)
            cells, state = [], "start"
            continue
        cells = cells or [""]
        if state == "quoted":
            if char == '"' and pair != '""':
                state = "closed"
            else:
                cells[-1] += char
                pos += char == '"'
        elif char == ",":
            cells.append("")
            state = "start"
        elif char == '"' and state == "start":
            state = "quoted"
        else:
            is_valid = is_valid and state != "closed"
            cells[-1] += char
            state = "bare"
    return [
        record for record in [*records, cells] if record
    ], is_valid and state != "quoted"


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def _read_csv(text):
    records, is_valid = split_csv(text)
    if not is_valid or not records or max(map(len, records)) > len(records[0]):
        return None, None
    headers, *rows = records
    padded = [row + [""] * (len(headers) - len(row)) for row in rows]
    return headers, [
        [None if cell in NULL_MARKERS else cell for cell in row] for row in padded
    ]


def _read_geojson(text):
    document = parse_json(text)
    features = document.get("features", []) if isinstance(document, dict) else None
    if not isinstance(features, list) or not all(
        isinstance(item, dict) for item in features
    ):
        return None, None
    rows = []
    for feature in features:
        row, geometry = feature.get("properties"), feature.get("geometry")
        row = dict(row) if isinstance(row, dict) else {}
        if isinstance(geometry, dict) and geometry.get("type") == "Point":
            row.update(
                zip(
                    ("_lon", "_lat"), (geometry.get("coordinates") or []) + [None, None]
                )
            )
        rows.append(row)

    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"))

    headers = sorted({header for row in rows for header in row})
    return headers, [[as_text(row.get(header)) for header in headers] for row in rows]


def load_landed_files(folder):
    """Yield each landed file with its source, headers, records, field bindings and status."""
    sources = {source["source_id"]: source for source in load(folder, "feed_sources")}
    for row in sorted(load(folder, "feed_files"), key=lambda row: row["file_id"]):
        file = SimpleNamespace(**row, source=sources.get(row["source_id"]))
        file.format = file.headers = file.records = file.bound = file.missing = None
        file.status = _classify_file(file)
        yield file


def _classify_file(file):
    if file.source is None:
        return "no_source"
    declared_format = file.source["feed_format"]
    file.format = "csv" if declared_format is None else declared_format.lower()
    readers = {"csv": _read_csv, "geojson": _read_geojson}
    if file.format not in readers:
        return "unsupported_format"
    file.headers, file.records = readers[file.format](file.file_text)
    if file.headers is None:
        return "unreadable"
    file.clean = [
        "_".join(re.split("[^a-z0-9]+", h.strip().lower())) for h in file.headers
    ]
    if len(set(file.clean)) < len(file.clean):
        return "header_clash"
    file.bound = {}
    for field, aliases in ALIASES.items():
        mapped_header = (file.source["field_map"] or {}).get(field) or None
        candidates = [(mapped_header, "map"), *((alias, "alias") for alias in aliases)]
        file.bound[field] = next(
            (c for c in candidates if c[0] in file.clean), (None, "unbound")
        )
    file.missing = ",".join(f for f in REQUIRED_FIELDS if not file.bound[f][0]) or None
    return "missing_fields" if file.missing else "ok"


def _extract_cells(folder, feed_format):
    return [
        dict(
            file_id=file.file_id,
            record_no=record_no,
            column_no=col_no,
            header=header,
            cell=cell,
        )
        for file in load_landed_files(folder)
        if file.format == feed_format
        for record_no, record in enumerate(file.records or [], 1)
        for col_no, (header, cell) in enumerate(zip(file.headers, record), 1)
    ]


def scan_csv(folder):
    return _extract_cells(folder, "csv")


def scan_geojson(folder):
    return [
        {k: v for k, v in row.items() if k != "column_no"}
        for row in _extract_cells(folder, "geojson")
    ]


def clean_headers(folder):
    return [
        dict(
            file_id=f.file_id,
            header=header,
            clean_header=clean,
            clash=f.clean.count(clean) > 1,
        )
        for f in load_landed_files(folder)
        if f.headers
        for header, clean in set(zip(f.headers, f.clean))
    ]


def bind_fields(folder):
    return [
        dict(file_id=file.file_id, field=field, bound_header=header, bound_by=bound_by)
        for file in load_landed_files(folder)
        for field, (header, bound_by) in (file.bound or {}).items()
    ]


def check_feed_files(folder):
    return [
        dict(
            file_id=file.file_id,
            source_id=file.source_id,
            status=file.status,
            missing_fields=file.missing,
            records=None if file.records is None else len(file.records),
        )
        for file in load_landed_files(folder)
    ]


def conform_feed_files(folder):
    return [
        dict(file_id=file.file_id, record_no=record_no, source_id=file.source_id)
        | {
            field: (
                record[file.clean.index(header)]
                if header
                else FIELD_DEFAULTS.get(field)
            )
            for field, (header, _) in file.bound.items()
        }
        for file in load_landed_files(folder)
        if file.status == "ok"
        for record_no, record in enumerate(file.records, 1)
    ]


def source_field_quality(folder):
    def is_usable(field, value):
        if field.endswith("_cnt"):
            return (
                number(value) is not None
                and number(value) >= 0
                and number(value).is_integer()
            )
        if field == "result":
            return bool(re.search("conditional|closed|pass|fail", value.lower()))
        parse = {"lat": number, "lon": number, "inspection_date": instant}.get(
            field, str
        )
        return parse(value) is not None

    columns = defaultdict(list)
    for row in conform_feed_files(folder):
        for field in ALIASES:
            columns[row["source_id"], field].append(row[field] or "")
    return [
        dict(
            source_id=source_id,
            field=field,
            records=len(values),
            blank=sum(not value.strip() for value in values),
            unusable=sum(
                not is_usable(field, value) for value in values if value.strip()
            ),
        )
        for (source_id, field), values in columns.items()
    ]


def header_drift(folder):
    readable_files = [
        file for file in load_landed_files(folder) if file.headers is not None
    ]
    latest_by_source, changes = {}, []
    for file in sorted(readable_files, key=lambda file: file.landed_at):
        previous_file = latest_by_source.get(file.source_id, file)
        latest_by_source[file.source_id] = file
        changes += [
            dict(
                file_id=file.file_id,
                clean_header=header,
                source_id=file.source_id,
                previous_file_id=previous_file.file_id,
                change_type="added" if header in file.clean else "dropped",
            )
            for header in set(file.clean) ^ set(previous_file.clean)
        ]
    return changes


def _match_keyword_label(text, labels, default):
    return next(
        (label for keyword, label in labels.items() if keyword in text.lower()), default
    )


def _clean_records(folder):
    result_labels = dict(conditional="CONDITIONAL PASS", closed="CLOSED") | {
        "pass": "PASS"
    }
    for row in conform_feed_files(folder):
        if instant(row["inspection_date"]):
            key_parts = (
                "nan" if row[k] is None else row[k].strip() for k in ("name", "address")
            )
            surrogate_key = hashlib.sha1(
                "|".join(key_parts).lower().encode()
            ).hexdigest()[:16]
            raw_result = row["result"] or ""
            yield row | {
                "id": surrogate_key if row["id"] is None else row["id"],
                "at": instant(row["inspection_date"]),
                "result": _match_keyword_label(
                    raw_result, result_labels | {"fail": "CLOSED"}, raw_result.upper()
                ),
            }


def stream_feed_files(folder):
    statuses_by_source = defaultdict(list)
    rows_by_source = defaultdict(list)
    for file in load_landed_files(folder):
        statuses_by_source[file.source_id].append(file.status)
    for row in _clean_records(folder):
        rows_by_source[row["source_id"]].append(row)
    return [
        dict(
            source_id=source_id,
            files=len(statuses),
            rejected_files=len(statuses) - statuses.count("ok"),
            clean_rows=len(rows_by_source[source_id]),
            premises=len({row["id"] for row in rows_by_source[source_id]}),
            newest=max((row["at"] for row in rows_by_source[source_id]), default=None),
        )
        for source_id, statuses in statuses_by_source.items()
    ]


def _years_before_report(years):
    return REPORT_TIME.replace(year=max(REPORT_TIME.year - years, 1))


def build_sources(folder):
    windows = {
        row["source_id"]: row["window_years"] or 0
        for row in load(folder, "feed_sources")
    }
    rows_by_premise = defaultdict(list)
    for row in _clean_records(folder):
        years = windows[row["source_id"]]
        in_window = years <= 0 or row["at"] >= _years_before_report(years)
        if in_window and None not in (row["name"], row["address"]):
            rows_by_premise[row["source_id"], row["id"]].append(row)
    return [_build_venue(rows) for rows in rows_by_premise.values()]


def _build_venue(rows):
    latest = max(rows, key=lambda row: row["at"])
    point = [number(latest["lat"]), number(latest["lon"])]
    recent = [row for row in rows if row["at"] >= _years_before_report(1)]
    results = [row["result"] for row in recent]
    closed = results.count("CLOSED")
    conditional = results.count("CONDITIONAL PASS")
    critical, noncritical = (
        sum(int(number(row[column]) or 0) for row in recent)
        for column in ("critical_cnt", "noncritical_cnt")
    )
    penalty = (
        40 * bool(closed) + 25 * min(conditional, 2) + 5 * critical + 10 * (not recent)
    )
    score = sorted([0, 100 - penalty, 100])[1]
    severity = max(2 * bool(closed), bool(conditional), (score < 40) + (score < 70))
    return dict(
        source_id=latest["source_id"],
        premise_id=latest["id"],
        name=latest["name"],
        address=latest["address"],
        latest_date=latest["at"].date(),
        latest_result=latest["result"],
        lat=None if None in point else point[0],
        lon=None if None in point else point[1],
        closed=closed,
        conditional=conditional,
        critical=critical,
        noncritical=noncritical,
        score=score,
        bucket=["safe", "caution", "avoid for now"][severity],
    )


def _read_published_files(folder):
    for file in sorted(
        load(folder, "published_files"), key=lambda file: file["file_id"]
    ):
        header, *records = split_csv(file["file_text"])[0] or [[]]
        yield file["file_id"], header, records


def scan_published(folder):
    return [
        dict(
            file_id=file_id,
            header_cells=len(header),
            records=len(records),
            short_records=sum(len(record) < len(header) for record in records),
            long_records=sum(len(record) > len(header) for record in records),
        )
        for file_id, header, records in _read_published_files(folder)
    ]


def lookup_rows(folder):
    rows = []
    for file_id, header, records in _read_published_files(folder):
        for record_no, record in enumerate(records, 1):
            cells = dict(reversed(list(zip(header, record))))
            fields = {
                field: next(filter(None, map(cells.get, headers)), "")
                for field, headers in PAGE_HEADERS.items()
            }
            rows.append(dict(file_id=file_id, record_no=record_no, **fields))
    return [row for row in rows if row["name"] and row["address"]]


def lookup_places(folder, search="ÄR"):
    def get_inspection_age(row):
        timestamp = instant(row["inspection_date"])
        return REPORT_TIME - timestamp if timestamp else timedelta.max

    histories = defaultdict(list)
    for row in sorted(lookup_rows(folder), key=get_inspection_age):
        histories[f"{fold(row['name'])}|{fold(row['address'])}"].append(row)
    hits = [
        (key, rows)
        for key, rows in histories.items()
        if fold(search)
        and any(fold(search) in fold(rows[0][k]) for k in ("name", "address"))
    ]
    statuses = {
        "pass": "ok",
        "cond": "warn",
        "fail": "bad",
        "closed": "bad",
        "hazard": "bad",
    }
    return [
        dict(
            hit_no=hit_no,
            line_no=line_no,
            place_key=key,
            name=rows[0]["name"],
            address=rows[0]["address"],
            shown_result=rows[0]["result"] or "—",
            status=_match_keyword_label(rows[0]["result"], statuses, "none"),
            last_day=rows[0]["inspection_date"][:10] or "—",
            line=_format_history_line(row),
        )
        for hit_no, (key, rows) in enumerate(hits[:50], 1)
        for line_no, row in enumerate(rows, 1)
    ]


def _format_history_line(row):
    code = row["code"] and f"Code: {row['code']}"
    prefix = [f"• {row['inspection_date'][:10]}", row["result"] or "—", code]
    return " — ".join(
        filter(None, [*prefix, row["violation"], row["action"], row["severity"]])
    )


def _make_type_check(*allowed_types):
    return lambda value: type(value) in allowed_types


def _is_whole_number(value):
    return type(value) in (int, float) and value == int(value)


_TEXT_PROPERTIES = (
    "premise_id",
    "name",
    "address",
    "latest_result",
    "latest_date",
    "bucket",
)
_COUNT_PROPERTIES = ("closed", "conditional", "critical", "noncritical")
_DOCUMENT_RULES = {
    "type": lambda value: value == "FeatureCollection",
    "features": _make_type_check(list),
}
_FEATURE_RULES = {
    "type": lambda value: value == "Feature",
    "geometry": _make_type_check(dict, type(None)),
    "properties": _make_type_check(dict),
    **{f"properties.{name}": _make_type_check(str) for name in _TEXT_PROPERTIES},
    "properties.score": _make_type_check(int, float),
    "properties.counts_12mo": _make_type_check(dict),
    **{
        f"properties.counts_12mo.{name}": _is_whole_number for name in _COUNT_PROPERTIES
    },
}


def _check_rules(root, rules):
    if not isinstance(root, dict):
        yield "$", "invalid"
    for path, is_valid in rules.items():
        *parent_keys, leaf_key = path.split(".")
        node = root
        for parent_key in parent_keys:
            node = node.get(parent_key) if isinstance(node, dict) else None
        if not isinstance(node, dict):
            continue
        if leaf_key in node and not is_valid(node[leaf_key]):
            yield path, "invalid"
        elif leaf_key not in node and "counts_12mo" not in path:
            yield path, "missing"


def find_document_errors(text):
    """Return (feature number, path, problem) for each schema violation in a venue document."""
    document = parse_json(text)
    features = document.get("features") if isinstance(document, dict) else None
    nodes = [document, *(features if isinstance(features, list) else [])]
    return [
        (feature_no, *violation)
        for feature_no, node in enumerate(nodes)
        for violation in _check_rules(
            node, _FEATURE_RULES if feature_no else _DOCUMENT_RULES
        )
    ]


def venue_violations(folder):
    return [
        dict(
            document_id=row["document_id"],
            feature_no=feature_no,
            path=path,
            problem=problem,
        )
        for row in load(folder, "venue_documents")
        for feature_no, path, problem in find_document_errors(row["document_text"])
    ]

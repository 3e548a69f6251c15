"""Naive reference implementations of the CSV ingestion and tag parsing rules."""

import re


def parse_csv(text: str) -> list[list[str] | None]:
    """Parse CSV text into records. A record with an unterminated quote is returned as None."""
    records, fields, value = [], [], ""
    in_quotes = False
    at_field_start = True
    is_blank_line = True
    i = 0
    while i < len(text):
        char, pair = text[i], text[i : i + 2]
        i += 1
        if in_quotes:
            if pair == '""':
                value, i = value + '"', i + 1
            elif char == '"':
                in_quotes = False
            else:
                value += char
        elif char == "\n" or pair == "\r\n":
            i += pair == "\r\n"
            if not is_blank_line:
                records.append([*fields, value])
            fields = []
            value = ""
            at_field_start = True
            is_blank_line = True
        elif char == ",":
            fields = [*fields, value]
            value = ""
            at_field_start = True
            is_blank_line = False
        else:
            in_quotes = at_field_start and char == '"'
            value += "" if in_quotes else char
            at_field_start = is_blank_line = False
    if not is_blank_line:
        records.append(None if in_quotes else [*fields, value])
    return records


def get_file_kind(file: dict) -> str | None:
    if re.fullmatch(r"videos_.*\.csv", file["file_name"], re.DOTALL):
        return "videos"
    return "category_title" if file["file_name"] == "category_title.csv" else None


def parse_valid_records(file: dict) -> list[dict]:
    """Return valid records keyed by column name, using the first of any duplicate columns."""
    header, *records = parse_csv(file["content"]) or [None]
    return [
        {name: fields[header.index(name)] or None for name in header}
        for fields in records
        if fields is not None and len(fields) == len(header)
    ]


def records_in_arrival_order(files: list[dict], kind: str) -> list[tuple[int, dict]]:
    """Return (file id, record) for every valid record in files of the given kind."""
    sorted_files = sorted(files, key=lambda file: (file["dropped_at"], file["file_id"]))
    return [
        (f["file_id"], row)
        for f in sorted_files
        if get_file_kind(f) == kind
        for row in parse_valid_records(f)
    ]


def expected_ledger_row(file: dict) -> tuple:
    kind = get_file_kind(file)
    records = parse_csv(file["content"]) if kind else []
    header = ",".join(records[0]) if records and records[0] is not None else None
    valid_count = len(parse_valid_records(file)) if kind else 0
    malformed_count = len(records) - valid_count - (header is not None)
    status = "ignored" if not kind else "error" if malformed_count else "finished"
    return (
        file["file_id"],
        file["file_name"],
        kind,
        status,
        header,
        valid_count,
        malformed_count,
    )


def tags(text: str | None) -> set[str]:
    raw_tags = [] if text in (None, "[none]") else text.split("|")
    return {tag.replace('"', "").strip(" ").lower() for tag in raw_tags} - {""}

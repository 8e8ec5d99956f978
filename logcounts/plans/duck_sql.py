"""SQL building blocks of the DuckDB statements that state what queries return.

They run over the landed tables registered as DuckDB views under their own
names, and serve as independent checks of the Spark plans. Timestamps come out
as UTC wall-clock values without a zone.
"""

# UTF-8 well-formedness in hex (Unicode Table 3-7): each alternative is one
# well-formed byte sequence, written as uppercase hex byte ranges.
_CONT = "[89AB][0-9A-F]"
UTF8_SEQUENCE = (
    "[0-7][0-9A-F]"
    f"|C[2-9A-F]{_CONT}|D[0-9A-F]{_CONT}"
    f"|E0[AB][0-9A-F]{_CONT}|E[1-9A-CEF]{_CONT}{_CONT}|ED[89][0-9A-F]{_CONT}"
    f"|F0[9AB][0-9A-F]{_CONT}{_CONT}|F[1-3]{_CONT}{_CONT}{_CONT}|F48[0-9A-F]{_CONT}{_CONT}"
)
# Maximal prefixes of well-formed sequences, longest first, then any one byte:
# each match is one ill-formed unit replaced by U+FFFD.
UTF8_BROKEN_UNIT = (
    f"E0[AB][0-9A-F]|E[1-9A-CEF]{_CONT}|ED[89][0-9A-F]"
    f"|F0[9AB][0-9A-F]{_CONT}|F[1-3]{_CONT}{_CONT}|F48[0-9A-F]{_CONT}"
    f"|F0[9AB][0-9A-F]|F[1-3]{_CONT}|F48[0-9A-F]"
    "|C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4]|.."
)


def decoded(blob: str) -> str:
    """DuckDB expression decoding ``blob`` as UTF-8 with U+FFFD replacement."""
    units = f"regexp_extract_all(hex({blob}), '{UTF8_SEQUENCE}|{UTF8_BROKEN_UNIT}')"
    repaired = (f"list_transform({units}, lambda u: CASE WHEN regexp_full_match(u, '{UTF8_SEQUENCE}') "
                f"THEN u ELSE 'EFBFBD' END)")
    return (f"(CASE WHEN {blob} IS NULL THEN NULL "
            f"WHEN regexp_full_match(hex({blob}), '(?:{UTF8_SEQUENCE})*') THEN decode({blob}) "
            f"ELSE decode(unhex(array_to_string({repaired}, ''))) END)")


def utf8_ok(blob: str) -> str:
    return f"regexp_full_match(hex({blob}), '(?:{UTF8_SEQUENCE})*')"


def utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


def bucket(ts: str, seconds: int) -> str:
    """Epoch-aligned interval start of a UTC wall-clock timestamp."""
    width = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {width}))"


# Distinct topic records with UTC wall-clock timestamps.
RECORDS = (
    "records AS (SELECT DISTINCT topic, part_no, msg_offset, msg_key, msg_value, "
    f"{utc('created_ts')} AS created_ts, {utc('appended_ts')} AS appended_ts FROM topic_messages)"
)
LINES = f"lines AS (SELECT *, {decoded('msg_value')} AS line FROM records)"
# Tokens split on U+0020; trailing empty tokens dropped, as Java's String.split.
TOKENS = (
    "tokens AS (SELECT topic, part_no, msg_offset, msg_key, created_ts, appended_ts, "
    "unnest(t) AS word, generate_subscripts(t, 1) - 1 AS pos "
    "FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS t FROM lines "
    "WHERE line = '' OR rtrim(line, ' ') <> ''))"
)
WITH_TOKENS = f"WITH {RECORDS}, {LINES}, {TOKENS} "

# Log events with decoded bodies and UTC receipt time.
EVENT_LINES = (
    f"event_lines AS (SELECT event_id, agent, {utc('received_at')} AS received_at, headers, "
    f"{decoded('body')} AS line FROM log_events)"
)
EVENT_TOKENS = (
    "event_tokens AS (SELECT event_id, received_at, headers, unnest(t) AS word "
    "FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS t FROM event_lines "
    "WHERE line = '' OR rtrim(line, ' ') <> ''))"
)
WITH_EVENT_TOKENS = f"WITH {EVENT_LINES}, {EVENT_TOKENS} "

# Effective counter delta rows: each batch's latest write, repeated rows once.
EFFECTIVE = (
    "deltas AS (SELECT table_name, writer_id, batch_id, written_at AT TIME ZONE 'UTC' AS written_at, "
    "row_key, family, qualifier, delta FROM counter_deltas), "
    "latest AS (SELECT table_name, writer_id, batch_id, max(written_at) AS written_at FROM deltas "
    "GROUP BY ALL), "
    "effective AS (SELECT DISTINCT d.* FROM deltas d JOIN latest l USING (table_name, writer_id, "
    "batch_id, written_at)), "
    "cells AS (SELECT table_name, row_key, family, qualifier, sum(delta)::BIGINT AS total "
    "FROM effective GROUP BY ALL)"
)
WITH_EFFECTIVE = f"WITH {EFFECTIVE} "

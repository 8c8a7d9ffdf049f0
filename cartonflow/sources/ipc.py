"""Command logs and spooled label files.

The print server logs every command it receives as ``yyyyMMdd_HHmm : raw``,
and the print spooler hands over ZPL files whose first line names the carton.
Both arrive as ``ipc_files(file_path, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartonflow import config


def command_log_scan(ipc_files: DataFrame) -> DataFrame:
    """Log lines as ``(file_path, line_no, logged_at, raw)``.

    The stamp before the first ':' is read as ``yyyyMMdd_HHmm`` when it is
    exactly that; otherwise the command stays, undated.  Lines without ':'
    and lines with nothing but blanks or control characters after it drop.
    """
    # Rows that share (file_path, line_no) are copies of one line.
    logs = ipc_files.filter(F.col("file_path").startswith("logs/")).select("file_path", "line_no", "line").distinct()
    pos = F.instr(F.col("line"), ":")
    stamp = F.trim(F.substring(F.col("line"), F.lit(1), pos - 1))
    raw = F.regexp_replace(F.substring(F.col("line"), pos + 1, F.length("line")), r"^ +", "")
    dated = stamp.rlike(r"^[0-9]{8}_[0-9]{4}$")
    # Built from its parts, so the session's time zone has no say.
    local = F.regexp_replace(stamp, r"^(....)(..)(..)_(..)(..)$", "$1-$2-$3 $4:$5:00")
    out = logs.filter(pos > 0).select(
        "file_path",
        "line_no",
        F.when(dated, local.try_cast("timestamp_ntz")).alias("logged_at"),
        raw.alias("raw"),
    )
    return out.filter(~F.col("raw").rlike(r"^[\s\p{Cntrl}]*$"))


def split_command(raw_col) -> DataFrame:
    """Tokens of a raw command: cut at CR, LF or ETX, split on '|', empties dropped."""
    body = F.regexp_extract(raw_col, "^([^\\r\\n\\u0003]*)", 1)
    return F.filter(F.split(body, r"\|"), lambda t: t != "")


def route_commands(scanned: DataFrame) -> DataFrame:
    """Command, key and printer of each scanned line, with acceptance."""
    toks = split_command(F.col("raw"))
    few = F.size(toks) < 3
    command = F.try_element_at(toks, F.lit(1))
    known = command.isin(*config.COMMAND_NAMES)
    return scanned.select(
        "file_path",
        "line_no",
        "logged_at",
        command.alias("command"),
        F.try_element_at(toks, F.lit(2)).alias("key"),
        F.try_element_at(toks, F.lit(3)).alias("printer"),
        (~few & known).alias("accepted"),
        F.when(few, F.lit("too_few_tokens")).when(~known, F.lit("unknown_command")).alias("reject_reason"),
    )


def command_route(ipc_files: DataFrame) -> DataFrame:
    return route_commands(command_log_scan(ipc_files))


def accepted(routed: DataFrame, *commands: str) -> DataFrame:
    out = routed.filter(F.col("accepted"))
    if commands:
        out = out.filter(F.col("command").isin(*commands))
    return out


def spool_route(ipc_files: DataFrame) -> DataFrame:
    """One row per spool file: its header as a Printer command, or pass-through."""
    first = (
        ipc_files.filter(F.col("file_path").startswith("spool/") & (F.col("line_no") == 1))
        .select("file_path", "line_no", "line")
        .distinct()
    )
    toks = F.filter(F.split(F.coalesce(F.col("line"), F.lit("")), r"[|\s]+"), lambda t: t != "")
    printer = F.split(F.col("file_path"), "/").getItem(1)
    is_cmd = F.coalesce(F.try_element_at(toks, F.lit(2)) == config.SPOOL_LABEL_TYPE, F.lit(False))
    carton = F.try_element_at(toks, F.lit(3))
    return first.select(
        "file_path",
        printer.alias("printer"),
        is_cmd.alias("is_command"),
        F.when(is_cmd, carton).alias("carton"),
        F.when(is_cmd, F.concat(F.lit("Printer|"), F.coalesce(carton, F.lit("")), F.lit("|"), printer, F.lit("|"))).alias(
            "command"
        ),
    )


def explode_carton_list(lists: DataFrame, list_col: str = "carton_list", delimiter: str = ",") -> DataFrame:
    """One row per position of a delimited carton-id list.

    Tokens are not trimmed and repeats stay.  An inner empty token gives a
    row whose id is NULL; a trailing empty token gives no row.
    """
    toks = F.split(F.col(list_col), "\\Q" + delimiter + "\\E", -1)
    # A list that is only the closing delimiter holds no ids.
    trimmed = (
        F.when(F.col(list_col) == delimiter, F.array().cast("array<string>"))
        .when(F.element_at(toks, -1) == "", F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(1))))
        .otherwise(toks)
    )
    keep = [c for c in lists.columns if c != list_col]
    return lists.select(*keep, F.posexplode(trimmed).alias("pos", "tok")).select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.when(F.col("tok") != "", F.col("tok")).alias("tc_lpn_id"),
    )


# Reference statement of the log scan, for checking against DuckDB.
COMMAND_LOG_SCAN_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_path, line_no, NULLIF(line, '') AS line FROM ipc_files WHERE file_path LIKE 'logs/%'
), p AS (
  SELECT file_path, line_no, line, strpos(line, ':') AS pos FROM l WHERE strpos(line, ':') > 0
), q AS (
  SELECT file_path, line_no, trim(substr(line, 1, pos - 1), ' ') AS stamp, ltrim(substr(line, pos + 1), ' ') AS raw FROM p
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(stamp, '[0-9]{8}_[0-9]{4}') THEN try_strptime(stamp, '%Y%m%d_%H%M') END AS logged_at,
       raw
FROM q
WHERE NOT regexp_full_match(raw, '[\s[:cntrl:]]*')
"""

# Reference statement of command routing over the scanned lines.
COMMAND_ROUTE_SQL = r"""
WITH scan AS (""" + COMMAND_LOG_SCAN_SQL + r"""),
t AS (
  SELECT file_path, line_no, logged_at,
         list_filter(string_split(regexp_extract(raw, '^[^\r\n\x03]*'), '|'), lambda x: x <> '') AS toks
  FROM scan
)
SELECT file_path, line_no, logged_at, toks[1] AS command, toks[2] AS key, toks[3] AS printer,
       len(toks) >= 3 AND coalesce(toks[1] IN ('Printer', 'CreateShipUnit', 'CancelShipUnit', 'UpgradeShipUnit',
         'GetShipUnitLabel', 'LoadShipUnits', 'ManifestTrailer', 'LoadAndInvoice'), false) AS accepted,
       CASE WHEN len(toks) < 3 THEN 'too_few_tokens'
            WHEN NOT coalesce(toks[1] IN ('Printer', 'CreateShipUnit', 'CancelShipUnit', 'UpgradeShipUnit',
              'GetShipUnitLabel', 'LoadShipUnits', 'ManifestTrailer', 'LoadAndInvoice'), false) THEN 'unknown_command'
       END AS reject_reason
FROM t
"""

# Reference statement of spool header routing.
SPOOL_ROUTE_SQL = r"""
WITH h AS (
  SELECT DISTINCT file_path, NULLIF(line, '') AS line FROM ipc_files WHERE file_path LIKE 'spool/%' AND line_no = 1
), t AS (
  SELECT file_path, split_part(file_path, '/', 2) AS printer,
         list_filter(regexp_split_to_array(coalesce(line, ''), '[|\s]+'), lambda x: x <> '') AS toks
  FROM h
)
SELECT file_path, printer,
       coalesce(toks[2] = 'PPK_Label_2x4', false) AS is_command,
       CASE WHEN toks[2] = 'PPK_Label_2x4' THEN toks[3] END AS carton,
       CASE WHEN toks[2] = 'PPK_Label_2x4' THEN 'Printer|' || coalesce(toks[3], '') || '|' || printer || '|' END AS command
FROM t
"""

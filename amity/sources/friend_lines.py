"""Friend-list text lines: validation, the quarantine of bad lines, typed lists and arcs.

A friend-list line is ``user_id<TAB>friend,friend,...``. Input rows carry the
line with the file it came from and its byte offset; two rows with the same
file and offset are one physical line delivered twice.

The per-line parse needs no shuffle. Only the de-duplication of physical lines
(hash on file and offset, evenly spread) and the optional merge of one user's
lines shuffle. Graph jobs start from :func:`list_entries`, which never gathers a
whole list into one row, so a hub whose list spans millions of lines does not
become one giant row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import FRIEND_ID_PAD, is_blank, is_int64_text, strip_chars

LINE_KEY = ["source_file", "byte_offset"]

# Reject reasons for friend-list lines, in the order they are tested.
FRIEND_REJECT_REASONS = ("blank", "extra_field", "bad_user_id", "bad_friend_id")


def physical_lines(raw: DataFrame) -> DataFrame:
    """One row per physical line: repeated deliveries of a (file, offset) are read once."""
    return raw.dropDuplicates(LINE_KEY)


def _list_text(second_field: Column) -> Column:
    """The list with spaces and carriage returns around entries removed and empty entries
    dropped, as plain regex rewrites (code-generated, no per-entry lambdas)."""
    s = F.coalesce(second_field, F.lit(""))
    s = F.regexp_replace(s, "[ \r]*,[ \r]*", ",")
    s = F.regexp_replace(s, r"^[ \r]+|[ \r]+\z", "")
    s = F.regexp_replace(s, ",{2,}", ",")
    return F.regexp_replace(s, r"^,|,\z", "")


def parse_friend_lines(raw: DataFrame, dedupe: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every physical line; ``reason`` is null for a valid line.

    Columns: source_file, byte_offset, line, landed_at, user_id, friends, reason.
    ``user_id`` and ``friends`` are set only for valid lines. ``dedupe=False``
    skips the physical-line de-duplication, for streams that de-duplicate
    with their own state. ``keep`` names further input columns to pass on.

    After normalization no entry is empty, so a valid list holds only digits
    and commas (a flat character class, linear even for lists of thousands of
    entries); casting it as a whole to ``array<bigint>`` leaves a null exactly
    where an entry overflows 64 bits.
    """
    fields = F.split(F.col("line"), "\t", -1)
    first = strip_chars(F.get(fields, 0), FRIEND_ID_PAD)
    listed = _list_text(F.get(fields, 1))
    parsed = raw.select(
        "source_file", "byte_offset", "line", "landed_at", *keep, fields.alias("_fields"),
        first.alias("_first"), listed.alias("_list"))
    ids = F.when(F.col("_list") == F.lit(""), F.array().cast("array<bigint>")).otherwise(
        F.split("_list", ",", -1).try_cast("array<bigint>"))
    parsed = parsed.select("*", ids.alias("_ids"))
    # an entry that overflows casts to null; array_join marks it with "-", which no digit run holds
    entries_ok = (F.col("_list").rlike(r"^[0-9,]*\z")
                  & ~F.array_join("_ids", ",", "-").contains("-"))
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.size("_fields") > 2, F.lit("extra_field"))
        .when(~is_int64_text("_first"), F.lit("bad_user_id"))
        .when(~F.coalesce(entries_ok, F.lit(False)), F.lit("bad_friend_id"))
    )
    parsed = parsed.select("*", reason.alias("reason"))
    valid = F.col("reason").isNull()
    out = parsed.select(
        "source_file", "byte_offset", "line", "landed_at", *keep,
        F.when(valid, F.col("_first").try_cast("bigint")).alias("user_id"),
        F.when(valid, F.col("_ids")).alias("friends"),
        "reason",
    )
    # De-duplicating after parsing also materializes the parsed lists in the
    # shuffle, so a later explode reads a column instead of re-running the parse
    # for every entry of a long line.
    return physical_lines(out) if dedupe else out


def valid_friend_lines(raw: DataFrame) -> DataFrame:
    """Valid lines only: user_id, friends (this line's entries, repeats kept)."""
    return parse_friend_lines(raw).where(F.col("reason").isNull()).select("user_id", "friends")


def friend_line_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: each physical line that fails validation, with the first failing reason."""
    return (parse_friend_lines(raw).where(F.col("reason").isNotNull())
            .select("source_file", "byte_offset", "line", "reason"))


def read_friend_lists(raw: DataFrame) -> DataFrame:
    """One row per user owning a valid line: all entries of all its lines, ascending.

    Repeats and the user's own id are kept; a user whose lines list nobody has
    an empty list.
    """
    return (valid_friend_lines(raw).groupBy("user_id")
            .agg(F.array_sort(F.flatten(F.collect_list("friends"))).alias("friends")))


def list_entries(lines: DataFrame) -> DataFrame:
    """One row per entry of valid lines: who lists whom. Repeats and self-entries are kept."""
    return lines.select("user_id", F.explode("friends").alias("friend_id"))


def list_sets(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) over valid lines: lists read as sets.

    Entries repeated within a line are dropped before the explode, so fewer
    rows reach the ``distinct`` shuffle.
    """
    return lines.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id")).distinct()


def sorted_list_sets(lines: DataFrame) -> DataFrame:
    """:func:`list_sets` of saved lines, with each list's entries side by side.

    Saved like this they take less room, and later groupings by user send
    whole lists. A very long list may reach over several tasks.
    """
    entries = lines.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
    return entries.repartitionByRange("user_id", "friend_id").distinct().sortWithinPartitions("user_id", "friend_id")


def friend_sets(raw: DataFrame) -> DataFrame:
    """:func:`list_sets` of raw lines."""
    return list_sets(valid_friend_lines(raw))

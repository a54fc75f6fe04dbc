"""Remove people who asked to be forgotten from every table that names them.

A valid friend-list line of an erased person goes; in other valid lines only the
entries that name erased people go, and the rest of the text stays as it was. A
line that can't be read goes as a whole if any part of it is an erased id.
Profile lines go by their first field, lookups by either person.

Erased ids are joined, never sent around as a list, so their number doesn't
matter. Untouched rows are copied unchanged, repeated deliveries too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import FRIEND_ID_PAD, parse_int64
from amity.session import written
from amity.sources.friend_lines import LINE_KEY, parse_friend_lines, physical_lines


def _ids(text: Column | str, separator: str) -> Column:
    """The ids among the parts of a text, each once."""
    return F.array_distinct(F.array_compact(F.transform(F.split(text, separator, -1), lambda t: parse_int64(t, FRIEND_ID_PAD))))


def _erased_of(lines: DataFrame, named: Column, erased: DataFrame) -> DataFrame:
    """Lines that name erased people, with their ids in ``gone``: never more than the line itself holds."""
    return (lines.select(*LINE_KEY, F.explode(named).alias("user_id")).join(erased, "user_id", "left_semi")
            .groupBy(*LINE_KEY).agg(F.collect_set("user_id").alias("gone")))


def changed_friend_lines(raw: DataFrame, erased: DataFrame) -> DataFrame:
    """source_file, byte_offset, new_line of every line to change; ``new_line`` is null where it goes.

    ``erased`` has one ``user_id`` per person. A row that repeats a physical line counts once.
    """
    lines = parse_friend_lines(raw).select(*LINE_KEY, "line", "user_id", F.col("reason").isNull().alias("valid"))
    touched = _erased_of(lines, _ids("line", "[\t,]"), erased)
    entries = F.split(F.substring_index("line", "\t", -1), ",", -1)
    stays = lambda t: ~F.coalesce(F.array_contains("gone", parse_int64(t, FRIEND_ID_PAD)), F.lit(False))
    rest = F.concat(F.substring_index("line", "\t", 1), F.lit("\t"), F.array_join(F.filter(entries, stays), ","))
    keeps = F.col("valid") & ~F.array_contains("gone", F.col("user_id"))
    return lines.join(touched, LINE_KEY).select(*LINE_KEY, F.when(keeps, rest).alias("new_line"))


def changed_profile_lines(raw: DataFrame, erased: DataFrame) -> DataFrame:
    """The profile lines to remove, in the columns of :func:`changed_friend_lines`."""
    owner = parse_int64(F.substring_index("line", ",", 1), FRIEND_ID_PAD)
    return (physical_lines(raw).select(*LINE_KEY, owner.alias("user_id")).join(erased, "user_id", "left_semi")
            .select(*LINE_KEY, F.lit(None).cast("string").alias("new_line")))


def with_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``raw`` with changed lines replaced and removed ones left out; columns stay as they are."""
    known = changes.select(*LINE_KEY, F.struct("new_line").alias("_change"))
    line = F.when(F.col("_change").isNull(), F.col("line")).otherwise(F.col("_change.new_line"))
    return (raw.join(known, LINE_KEY, "left").where("_change is null or _change.new_line is not null")
            .withColumn("line", line).select(*raw.columns))


def lookups_without(raw: DataFrame, erased: DataFrame) -> DataFrame:
    """The lookups that name no erased person."""
    named = (raw.select("lookup_id", F.explode(F.array("person_a", "person_b")).alias("person"))
             .select("lookup_id", parse_int64("person", FRIEND_ID_PAD).alias("user_id"))
             .join(erased, "user_id", "left_semi").select("lookup_id").distinct())
    return raw.join(named, "lookup_id", "left_anti").select(*raw.columns)


def erase_people(friend_tables: dict[str, DataFrame], profile_tables: dict[str, DataFrame],
                 lookup_tables: dict[str, DataFrame], erased: DataFrame, out_dir: str) -> DataFrame:
    """Write all tables anew as ``out_dir/<name>.parquet`` and return the changed lines with their ``table_name``.

    The sources are only read, and a table that exists in ``out_dir`` is an
    error: after a stop, run again with a new folder and switch over to it once
    this function has returned. Each written table is free of erased people.
    """
    erased = written(erased.select("user_id").distinct(), "erased-people")
    report = None
    for tables, changed in ((friend_tables, changed_friend_lines), (profile_tables, changed_profile_lines)):
        for name, raw in tables.items():
            changes = written(changed(raw, erased), "changed-lines")
            with_changes(raw, changes).write.parquet(f"{out_dir}/{name}.parquet")
            named = changes.select(F.lit(name).alias("table_name"), *LINE_KEY, "new_line")
            report = named if report is None else report.union(named)
    for name, raw in lookup_tables.items():
        lookups_without(raw, erased).write.parquet(f"{out_dir}/{name}.parquet")
    return report

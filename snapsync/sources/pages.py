"""XML page landings to one row per record slot.

A landing is one fetched page: ``page_offset``, ``total_count``,
``fetched_at`` and the XML ``body``.  Bodies are parsed with Spark's built-in
``from_xml`` against a declared schema, keeping text exactly as written
(``ignoreSurroundingSpaces`` off).  A body that is not well-formed lands in the
corrupt-record column and is skipped; ``Observation`` counts such landings
without an extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

SLOT_META = ["page_offset", "fetched_at", "position"]


def _custom_field(fields: Column, field_id: str) -> Column:
    """Value text of the first custom field with this id, in document order."""
    return F.get(F.filter(fields, lambda c: c["_id"] == F.lit(field_id)), 0)["value"]


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's records map from XML to flat raw-text columns."""

    name: str
    record_tag: str
    record_ddl: str
    columns: dict = field(default_factory=dict)

    @property
    def page_ddl(self) -> str:
        return f"{self.record_tag} array<struct<{self.record_ddl}>>, _corrupt_record string"

    @property
    def ending(self) -> str:
        """Matches a body in which nothing but comments and instructions follows the root."""
        root = rf"(</{self.name}\s*>|<{self.name}(\s[^<>]*)?/>)"
        return rf"(?s){root}(\s|<!--.*?-->|<\?.*?\?>)*+\z"

    def flat(self, rec: Column) -> list[Column]:
        return [fn(rec).alias(name) for name, fn in self.columns.items()]


USERS = FeedSpec(
    "users", "user",
    "id string, login string, firstname string, lastname string, mail string",
    {c: (lambda r, c=c: r[c]) for c in ["id", "login", "firstname", "lastname", "mail"]},
)

ISSUES = FeedSpec(
    "issues", "issue",
    "id string, custom_fields struct<custom_field array<struct<_id string, value string>>>",
    {
        "id": lambda r: r["id"],
        "work_order_raw": lambda r: _custom_field(r["custom_fields"]["custom_field"], "5"),
        "story_points_raw": lambda r: _custom_field(r["custom_fields"]["custom_field"], "9"),
    },
)

ENTRIES = FeedSpec(
    "time_entries", "time_entry",
    "id string, issue struct<_id string>, user struct<_id string, _name string>, "
    "activity struct<_id string, _name string>, hours string, comments string, "
    "spent_on string, created_on string, updated_on string",
    {
        "id": lambda r: r["id"],
        "issue_id": lambda r: r["issue"]["_id"],
        "user_id": lambda r: r["user"]["_id"],
        "user_name": lambda r: r["user"]["_name"],
        "activity_id": lambda r: r["activity"]["_id"],
        "activity_name": lambda r: r["activity"]["_name"],
        "hours": lambda r: r["hours"],
        "comments": lambda r: r["comments"],
        "spent_on": lambda r: r["spent_on"],
        "created_on": lambda r: r["created_on"],
        "updated_on": lambda r: r["updated_on"],
    },
)

SPECS = {s.name: s for s in (USERS, ISSUES, ENTRIES)}


def parse_landings(pages: DataFrame, spec: FeedSpec) -> DataFrame:
    """Landings with the parsed page and a ``well_formed`` flag.

    The parser stops at the end of the root, so what follows it is checked apart.
    """
    page = F.from_xml(F.col("body"), spec.page_ddl, XML_OPTIONS)
    return (pages.select("page_offset", "total_count", "fetched_at", page.alias("page"),
                          F.col("body").rlike(spec.ending).alias("ends"))
            .select("page_offset", "total_count", "fetched_at",
                    (F.col("page")["_corrupt_record"].isNull() & F.col("ends")).alias("well_formed"),
                    F.col("page")[spec.record_tag].alias("records")))


def records_of_parsed(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Record slots of parsed landings (see ``parse_landings``); malformed ones give none.

    Malformed landings are dropped by exploding a NULL record list rather
    than by a filter on the parsed page: a filter would be pushed below the
    parse and make Spark parse each body more than once.
    """
    records = F.when(F.col("well_formed"), F.col("records"))
    slots = (parsed.select("page_offset", "fetched_at", F.posexplode_outer(records).alias("position", "rec"))
             .where(F.col("position").isNotNull()))
    return slots.select(*SLOT_META, *spec.flat(F.col("rec")))


def page_records(pages: DataFrame, spec: FeedSpec, observation: Observation | None = None) -> DataFrame:
    """One row per record slot of every well-formed landing, raw text kept.

    ``position`` is the 0-based index of the record in its page.  When an
    ``observation`` is given it receives ``landings`` and
    ``malformed_landings`` once the result is computed.
    """
    parsed = parse_landings(pages, spec)
    if observation is not None:
        parsed = parsed.observe(observation, F.count(F.lit(1)).alias("landings"),
                                F.count_if(~F.col("well_formed")).alias("malformed_landings"))
    return records_of_parsed(parsed, spec)


def xml_feed_scan(spark, path: str, spec: FeedSpec) -> DataFrame:
    """One row per record of XML page files under ``path`` (one page per file).

    For pages stored as files rather than as landing rows: Spark's XML source
    splits the files by ``rowTag`` and reads the records with the feed's
    declared raw schema, text untrimmed.  The flat columns match
    ``page_records`` without the slot position.
    """
    rec = (spark.read.format("xml").option("rowTag", spec.record_tag)
           .option("ignoreSurroundingSpaces", "false").option("mode", "DROPMALFORMED")
           .schema(spec.record_ddl).load(path))
    return rec.select(*spec.flat(F.struct(*[F.col(c) for c in rec.columns])))

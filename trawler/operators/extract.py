"""Extraction of POI records and rule-based fields from page bodies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trawler.functions.body import decode_body, invalid_sequence_count, is_valid_utf8
from trawler.functions.markup import repair_html
from trawler.functions.poi import first_texts_of_html, flat_poi_columns, poi_of_texts
from trawler.functions.xpath import check_xpath, selects_elements, xpath_first_text, xpath_matches
from trawler.session import new_work_dir, spread_for_cpu, store


def with_markup(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``xml`` (repaired markup, null for a missing or empty body) and
    ``parse_error`` (why a body cannot be parsed, else null)."""
    text = decode_body(F.col(body_col))
    return (pages
            .withColumn("xml", repair_html(text))
            .withColumn("parse_error", parse_error(body_col)))


def parse_error(body_col: str) -> Column:
    """Why a body cannot be parsed, else null."""
    return (F.when(F.col(body_col).isNull(), F.lit("no body"))
            .when(F.octet_length(F.col(body_col)) == 0, F.lit("empty document")))


def poi_records(pages: DataFrame, keys: list[str], body_col: str = "body",
                keep_placeholder: bool = False, with_size: bool = False) -> DataFrame:
    """``keys + poi, error``: the nested POI record of each page, or the parse error.

    ``keys`` may include any columns to carry through; ``with_size`` adds
    ``body_bytes``.
    """
    size = [F.octet_length(body_col).cast("long").alias("body_bytes")] if with_size else []
    # A page is repaired and read in one call, so that its markup is not passed on.
    parsed = pages.select(*keys, *size, parse_error(body_col).alias("parse_error"),
                          first_texts_of_html(decode_body(F.col(body_col))).alias("texts"))
    poi = F.when(F.col("parse_error").isNull(), poi_of_texts(F.col("texts"), keep_placeholder))
    return parsed.select(*keys, *(["body_bytes"] if with_size else []), poi.alias("poi"),
                         F.coalesce("parse_error", F.when(F.col("texts")["name"].isNull(), F.lit("no markup"))).alias("error"))


def poi_records_of_text(pages: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys + poi``: the nested POI record of pages that are decoded already, null for a null text."""
    texts = pages.select(*keys, first_texts_of_html(F.col(text_col)).alias("texts"))
    return texts.select(*keys, poi_of_texts(F.col("texts")).alias("poi"))


def successful_answers(responses: DataFrame) -> DataFrame:
    """Status-200 answers, spread over all cores for the per-page work that follows."""
    return spread_for_cpu(responses.filter(F.col("status") == 200).select("url", "attempt", "body"))


def extract_poi_records(responses: DataFrame) -> DataFrame:
    """Nested POI record of every distinct status-200 answer: ``url, attempt, poi, error``.

    Copies of an answer are identical, so they are collapsed after
    extraction, where rows are small, instead of shuffling bodies.
    """
    return poi_records(successful_answers(responses), ["url", "attempt"]).dropDuplicates(["url", "attempt"])


def flatten_poi_records(records: DataFrame) -> DataFrame:
    """Six flat string columns in output order, for records that exist."""
    keys = [c for c in records.columns if c not in ("poi", "error")]
    return records.filter(F.col("poi").isNotNull()).select(*keys, *flat_poi_columns("poi"))


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Every distinct answer with a body, as UTF-8 text: ``url, attempt, text``."""
    return (responses.filter(F.col("body").isNotNull())
            .select("url", "attempt", decode_body(F.col("body")).alias("text"))
            .dropDuplicates(["url", "attempt"]))


def undecodable_bodies(responses: DataFrame) -> DataFrame:
    """Status-200 bodies that are not valid UTF-8, with how many sequences are lost."""
    return (successful_answers(responses)
            .filter(F.col("body").isNotNull() & ~is_valid_utf8(F.col("body")))
            .select("url", "attempt",
                    invalid_sequence_count(F.col("body")).alias("n_invalid"),
                    F.octet_length("body").cast("long").alias("body_bytes"))
            .dropDuplicates(["url", "attempt"]))


def repaired_pages(responses: DataFrame) -> DataFrame:
    """Every distinct status-200 answer with its repaired, well-formed markup."""
    return (with_markup(successful_answers(responses))
            .select("url", "attempt", F.octet_length("body").cast("long").alias("body_bytes"),
                    "xml", "parse_error")
            .dropDuplicates(["url", "attempt"]))


# -- rule-based extraction ---------------------------------------------------

@dataclass(frozen=True)
class Rule:
    rule_set: str
    field: str
    xpath: str


def validate_xpath_rules(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Each distinct rule with ``valid`` and ``conflict`` flags.

    Rules are configuration, a handful of rows; each distinct path is checked
    once on the driver before any page is parsed (see
    :func:`trawler.functions.xpath.check_xpath`).
    """
    distinct = rules.select("rule_set", "field", "xpath").distinct()
    paths = [r["xpath"] for r in distinct.select("xpath").distinct().collect()]
    verdicts = [(p, check_xpath(spark, p)) for p in paths]
    checked = spark.createDataFrame(verdicts, "xpath string, reason string")
    n_paths = F.size(F.collect_set("xpath").over(Window.partitionBy("rule_set", "field")))
    return (distinct.join(checked, "xpath", "left")
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("conflict", n_paths > 1)
            .select("rule_set", "field", "xpath", "valid", "conflict", "reason"))


def valid_rules(spark: SparkSession, rules: DataFrame, rule_set: str) -> list[Rule]:
    checked = validate_xpath_rules(spark, rules.filter(F.col("rule_set") == rule_set))
    rows = checked.filter(F.col("valid")).select("field", "xpath").distinct().orderBy("field", "xpath").collect()
    return [Rule(rule_set, r["field"], r["xpath"]) for r in rows]


def xpath_extract(pages: DataFrame, rules: list[Rule], keys: list[str]) -> DataFrame:
    """``keys + field, xpath, matches`` for every page and rule.

    ``pages`` must carry ``xml`` and ``parse_error`` (see :func:`with_markup`).
    Matches are string values in document order, unstripped; a page that
    cannot be parsed gives null matches. All rules are evaluated in one
    projection, then unpivoted, so each page is read once. Pages are stored and
    read twice if a rule can select elements, whose number must be known first.
    """
    if not rules:
        schema = ", ".join([f"{k} string" for k in keys] + ["field string", "xpath string",
                                                            "matches array<string>"])
        return pages.sparkSession.createDataFrame([], schema)
    most = {}
    if wide := [r.xpath for r in rules if selects_elements(r.xpath)]:
        pages = store(pages.select(*keys, "xml", "parse_error"), new_work_dir(pages.sparkSession, "xpath-pages"))
        counts = pages.agg(*(F.max(F.size(xpath_matches("xml", path))) for path in wide)).first()
        most = dict(zip(wide, (n or 0 for n in counts), strict=True))
    entries = [F.struct(F.lit(r.field).alias("field"), F.lit(r.xpath).alias("xpath"),
                        F.when(F.col("parse_error").isNull(), xpath_matches("xml", r.xpath, most.get(r.xpath, 0))).alias("matches"))
               for r in rules]
    return (pages.select(*keys, F.explode(F.array(*entries)).alias("e"))
            .select(*keys, "e.field", "e.xpath", "e.matches"))


def pages_heading_extract(pages: DataFrame) -> DataFrame:
    """Article heading and second navigation link of stored web pages.

    ``pages``: ``page_id, html``. Both fields are null for a null page.
    """
    xml = repair_html(F.col("html"))
    doc = spread_for_cpu(pages.select("page_id", "html")).select("page_id", "html", xml.alias("xml"))
    return doc.select(
        "page_id",
        F.when(F.col("html").isNotNull(), F.coalesce(xpath_first_text("xml", "//article/h1/text()"),
                                                     F.lit(""))).alias("heading"),
        F.when(F.col("html").isNotNull(), F.coalesce(xpath_first_text("xml", "//nav//li[2]/a[1]/text()"),
                                                     F.lit(""))).alias("nav_second"),
    )


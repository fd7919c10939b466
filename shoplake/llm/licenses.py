"""Licence detection for each file in a source tree, using only built-in Spark SQL functions.

1. Comment markers are stripped so that headers read as plain text. A *section* is a paragraph plus the list of
   clauses that follows it. A *notice* is the full text of a licence file, or any section, paragraph, sentence or
   line of a sentence that contains a licence keyword. Notices are matched to templates by the cosine similarity of
   sparse TF-IDF vectors, computed as a join on terms. IDF is computed over the templates and is highest for
   out-of-vocabulary terms, so unrelated wording lowers the similarity.
2. A file without its own notice inherits from the licence file in its nearest ancestor folder. Ancestors are
   resolved per distinct folder, by a join on path prefixes.

Only notices and paths are shuffled. Notices are grouped by file, so even one that appears in a third of all files
does not become a hot key.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from shoplake.llm.corpus import text_or_empty
from shoplake.operators.skew import join_stored
from shoplake.session import checkpointed

UNRECOGNIZED = "NOASSERTION"
# Many open-source licences also start with "All rights reserved", so this applies only if a file has no other match.
RESERVED = "LicenseRef-Proprietary"
MIN_SIMILARITY = 0.75
# Templates are broadcast, so their size is limited.
MAX_TEMPLATE_BYTES = 8 << 20

# Lowercase substrings; a legal notice contains at least one of them.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc0",
)
_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)(-[^/]*)?(\.(txt|md|rst|lesser|apache|bsd|mit))?$"
# Matches a marker that opens, continues or closes a comment at the start of a line, plus any horizontal rule after it.
_COMMENT_MARKER_PATTERN = (
    r"(?m)^\h*+(?:/[/*]++!?|\(\*++|\{-|<!--|\*++[/)]?|--++>?|[#;%!]++|\"{3}|'{3}|(?:\.\.|dnl|REM)(?!\S))"
    r"(?:[-=*#/~_\h]++$)?"
)
# After a blank line, an asterisk before text is a bullet rather than a block comment continuation.
_STAR_BULLET_PATTERN = r"(\n\h*+\r?\n\h*+)\*(?=\h++\S)"
# Code may follow the end of a block comment without a blank line.
_COMMENT_END_PATTERN = r"\*/|-->"
_PARAGRAPH_BREAK_PATTERN = r"(?<!\s)(?=\h*+\r?\n\h*+\r?\n)\s++"
# A clause starts with a bullet or a label like "2." or "(b)". BSD licence clauses may have neither.
_SECTION_BREAK_PATTERN = (
    _PARAGRAPH_BREAK_PATTERN
    + r"(?![-*•]\s|\(?\w{1,2}[.)]\s|Redistributions\s|Neither the name)"
)
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s"
_LINE_BREAK_PATTERN = r"\n|" + _SENTENCE_BREAK_PATTERN


def standard_templates() -> dict[str, list[str]]:
    """Load the standard notices and headers of common licences, keyed by SPDX identifier."""
    return json.loads(
        resources.files(__package__)
        .joinpath("license_templates.json")
        .read_text(encoding="utf-8")
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the applicable licence for each row with ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``inherited``, and ``license_path`` (the file that
    declares the licence). The last four are null if no licence applies. A file's first matching section takes
    precedence, since third-party licences follow its own. Within that section, the notice with the most matching
    wording is chosen; among licence files in one folder, the most similar. Ties are broken alphabetically.
    A licence file that matches no template, even an empty one, is ``NOASSERTION`` and overrides those in ancestor
    folders. A row with a null path inherits nothing. Duplicate rows get the same result, and other columns are ignored.
    """
    path_parts = array_remove(split("path", "/"), "")
    folder = array_join(
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
    )
    files = files.select(
        "doc_id",
        "path",
        unhex(sha2(to_json(struct("doc_id", "path")), 256)).alias("file"),
        folder.alias("folder"),
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias("governs"),
        text_or_empty().alias("text"),
    )
    matches = _match_templates(
        _extract_notices(files),
        standard_templates() if templates is None else templates,
        min_similarity,
    )
    scanned_files = checkpointed(
        join_stored(files.drop("text"), matches, ["file"])
        .withColumn("license", coalesce("license", when(col("governs"), UNRECOGNIZED)))
        .drop("file")
    )
    return join_stored(
        scanned_files, _resolve_folder_licenses(scanned_files), ["folder"]
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, folder_license) AS license",
        "IF(license IS NULL, folder_similarity, similarity) AS similarity",
        "IF(coalesce(license, folder_license) IS NULL, NULL, license IS NULL) AS inherited",
        "IF(license IS NULL, license_path, path) AS license_path",
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Return the ``text`` of each notice with its ``file`` and ``section`` number. Section 0 is the whole file."""

    def has_license_keyword(text: Column) -> Column:
        return exists(
            array(lower(text)),
            lambda lowercased: reduce(or_, map(lowercased.contains, LICENSE_KEYWORDS)),
        )

    text = col("text")
    is_license_file = col("governs")
    sections = posexplode(
        array_prepend(
            split(_strip_comment_markers(text), _SECTION_BREAK_PATTERN),
            when(is_license_file, text),
        )
    )
    passages = concat(
        array(text),
        *(
            split(text, pattern)
            for pattern in (
                _PARAGRAPH_BREAK_PATTERN,
                _SENTENCE_BREAK_PATTERN,
                _LINE_BREAK_PATTERN,
            )
        ),
    )
    notices = when(
        col("section") > 0, array_distinct(F.filter(passages, has_license_keyword))
    ).otherwise(array(text))
    return (
        files.filter(is_license_file | has_license_keyword(text))
        .select("file", sections.alias("section", "text"))
        .filter(text.isNotNull())
        .select("file", "section", explode(notices).alias("text"))
    )


def _strip_comment_markers(text: Column) -> Column:
    """Remove comment markers from ``text``. A marker-only line becomes blank, and so ends a paragraph."""
    with_dash_bullets = regexp_replace(text, _STAR_BULLET_PATTERN, "$1-")
    return regexp_replace(
        regexp_replace(with_dash_bullets, _COMMENT_MARKER_PATTERN, ""),
        _COMMENT_END_PATTERN,
        "\n\n",
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each word and number, treating 2/2.0 and licence/license as equal."""
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    terms = texts.select(
        *keys,
        explode(regexp_extract_all(normalized, lit(r"\p{L}+|[1-9]\d*"), 0)).alias(
            "term"
        ),
    )
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Return the templates' inverted index (``term``, ``idf``, ``postings``) and the out-of-vocabulary ``idf``."""
    records = [
        {"license": name, "text": text}
        for name, variants in templates.items()
        for text in variants
    ]
    if len(templates_json := json.dumps(records)) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"The licence templates exceed {MAX_TEMPLATE_BYTES} bytes.")

    def idf(templates_with_term: Column) -> Column:
        return 1 + ln((len(records) + 1) / (templates_with_term + 1))

    exploded = posexplode(
        from_json(lit(templates_json), "array<struct<license: string, text: string>>")
    )
    template_rows = (
        spark.range(1, numPartitions=1)
        .select(exploded.alias("template", "row"))
        .select("template", "row.*")
    )
    index = (
        _term_frequencies(template_rows, "template", "license")
        .withColumn("idf", idf(count("*").over(Window.partitionBy("term"))))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
        )
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "license", "weight", "norm")).alias(
                "postings"
            )
        )
    )
    return index, idf(lit(0))


def _match_templates(
    notices: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return ``license`` and ``similarity`` for each ``file`` with a notice that matches a template."""
    index, oov_idf = _build_template_index(notices.sparkSession, templates)
    # Every later grouping includes the file, so this is the only shuffle needed.
    notices = (
        notices.repartition("file")
        .groupBy("file", "text")
        .agg(F.min("section").alias("section"))
    )
    notice_keys = ("file", "section", "notice")
    similarities = (
        _term_frequencies(notices.withColumn("notice", xxhash64("text")), *notice_keys)
        .join(broadcast(index), "term", "left")
        .withColumn("own", col("tf") * coalesce("idf", oov_idf))
        .withColumn(
            "own",
            col("own")
            / sqrt(F.sum(col("own") ** 2).over(Window.partitionBy(*notice_keys))),
        )
        .select(*notice_keys, "own", inline("postings"))
        .groupBy(*notice_keys, "template", "license", "norm")
        .agg(
            F.round(F.sum(col("own") * col("weight") / col("norm")), 6).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
    )
    is_proprietary = col("license") == RESERVED
    match_weight = col("similarity") * F.round("norm", 6)
    match = struct(
        is_proprietary.alias("reserved"),
        "section",
        (-match_weight).alias("rank"),
        "license",
        "similarity",
    )
    return (
        similarities.groupBy(*notice_keys)
        .agg(min_by(match, struct(-col("similarity"), match)).alias("match"))
        .groupBy("file")
        .agg(F.min("match").alias("match"))
        .select("file", "match.license", "match.similarity")
    )


def _resolve_folder_licenses(scanned_files: DataFrame) -> DataFrame:
    """Find the licence file for each ``folder``, in the folder itself or its nearest ancestor that has one."""
    license_info = expr(
        "struct(license AS folder_license, similarity AS folder_similarity, path AS license_path)"
    )
    declared_licenses = (
        scanned_files.filter("governs")
        .groupBy(col("folder").alias("ancestor"))
        .agg(
            min_by(
                license_info, struct(-coalesce("similarity", lit(0.0)), license_info)
            ).alias("best")
        )
        .select("ancestor", "best.*")
    )
    ancestors = expr(
        "transform(sequence(0, size(split(folder, '/'))), depth -> substring_index(folder, '/', depth))"
    )
    folder_ancestors = (
        scanned_files.select("folder")
        .distinct()
        .select("folder", posexplode(ancestors).alias("depth", "ancestor"))
    )
    return (
        join_stored(folder_ancestors, declared_licenses, ["ancestor"])
        .filter("folder_license IS NOT NULL")
        .groupBy("folder")
        .agg(
            max_by(
                struct("folder_license", "folder_similarity", "license_path"), "depth"
            ).alias("nearest")
        )
        .select("folder", "nearest.*")
    )

"""License detection in native Spark: TF-IDF template matching, then inheritance by path."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airtally.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from airtally.llm.storage import store
from airtally.sources.scratch import release_materialized

MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

_HIGH_CONFIDENCE_SIMILARITY = 0.65
# Maximum paragraphs in a short license, from its title or copyright holder to its disclaimer.
_SECTION_PARAGRAPHS = 12
_UP_TO_DISCLAIMER_PATTERN = r"(?s)\A.*?\bas\s++is\b.*?(?:\n\n|\z)"
# A passage is matched against the templates if it contains one of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "released under",
    "cc by",
    "cc-by",
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(unlicense|licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_BLOCK_COMMENT_PATTERN = r'(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z)'
_UNCOMMENTED_LINE_PATTERN = r"(?md)^(?![ \t]*+(?:#|//|--|;|%)).*+\n?"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_SENTENCE_END_PATTERN = r"\n(?![ \t]*+version )|[.!?][ \t]++(?!\d)"


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Assign each file its declared license, falling back to the nearest enclosing folder's.

    `files` has `doc_id`, `repo`, `path` and `text`; `templates` has `license` and `text`. License
    files are matched in full, by section and by paragraph. In every file, each comment and sentence
    containing a license keyword is also matched, regardless of position. A passage declares the
    license of its most similar template if the cosine similarity is at least `min_similarity`.
    Within a file, a license grant takes precedence over "all rights reserved", then a
    high-confidence match over a low-confidence one, then the earliest passage.

    A license file (LICENSE, COPYING, etc.) applies to its folder and all subfolders, unless a
    deeper one overrides it. If it matches no template, it and the files inheriting from it are
    `UNRECOGNISED`. If a folder has several, the recognized one with the smallest path is used.

    Returns one row per input row: `doc_id`, `repo`, `path`, `license`, `similarity`, `inherited`,
    and `stated_in`, the path of the declaring file. The last four are null if no license is found.
    Null text is treated as empty. Files with a null path inherit nothing, and files with a null
    `repo` are treated as one repository. Other columns are ignored. Empty input gives empty output.
    """
    templates = (
        build_standard_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    scanned = files.select(
        "doc_id",
        "repo",
        "path",
        is_license_file.alias("governs"),
        lower("text").alias("text"),
    )
    paragraphs = when(col("governs"), split("text", _BLANK_LINE_PATTERN))
    scanned = scanned.withColumn("paragraphs", paragraphs).withColumn(
        "passages", _extract_passages()
    )
    scanned = store(scanned.drop("text", "paragraphs"), "passages")

    # License headers are heavily duplicated, so match each distinct list of passages only once.
    notice_hash = when(size("passages") > 0, md5(to_json("passages"))).alias("notice")
    notices = scanned.where("size(passages) > 0").select("passages").distinct()
    passages = notices.select(
        notice_hash, posexplode("passages").alias("place", "text")
    )
    matches = match_templates(passages, ["notice", "place"], templates)
    precedence = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        col("similarity") < _HIGH_CONFIDENCE_SIMILARITY,
        "place",
    )
    notice_licenses = (
        matches.where(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(min_by(struct("license", "similarity"), precedence).alias("own"))
    )
    notice_licenses = store(notice_licenses, "stated-licenses")

    file_notices = scanned.select(
        "doc_id",
        "repo",
        "path",
        "governs",
        _folder_segments().alias("folder"),
        notice_hash,
    )
    has_no_notice = col("notice").isNull()
    file_licenses = file_notices.where(~has_no_notice).join(
        notice_licenses, "notice", "left"
    )
    file_licenses = file_licenses.unionByName(
        file_notices.where(has_no_notice), allowMissingColumns=True
    )
    unknown_license = struct(
        lit(UNRECOGNISED).alias("license"), lit(0.0).alias("similarity")
    )
    declared_license = coalesce("own", when(col("governs"), unknown_license)).withField(
        "stated_in", col("path")
    )
    file_licenses = store(
        file_licenses.withColumn("own", declared_license).drop("notice"), "own-licenses"
    )
    release_materialized(scanned, notice_licenses)

    effective_license = coalesce("own", "above")
    return (
        file_licenses.withColumn("place", _folder_join_key("folder"))
        .join(
            store(_resolve_inherited_licenses(file_licenses), "folder-licenses"),
            "place",
            "left",
        )
        .select(
            "doc_id",
            "repo",
            "path",
            effective_license["license"].alias("license"),
            effective_license["similarity"].alias("similarity"),
            when(effective_license.isNotNull(), col("own").isNull()).alias("inherited"),
            effective_license["stated_in"].alias("stated_in"),
        )
    )


def match_templates(
    passages: DataFrame, key: list[str], templates: DataFrame
) -> DataFrame:
    """Return the `license` and cosine `similarity` of the best template for each `key`'s `text`.

    Terms are word unigrams and bigrams, weighted by (1 + ln count) times their smoothed IDF over
    the templates. Out-of-vocabulary terms get the maximum IDF, so unrelated text lowers the
    similarity. Dot products are computed by joining on the term, so only shared terms are
    multiplied. Ties are broken by license name, ascending.
    """
    template_texts = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    template_texts = template_texts.withColumn("template", xxhash64("license", "text"))
    max_idf = 1 + log(lit(1 + template_texts.count()))
    template_terms = (
        _compute_term_frequencies(template_texts, ["template", "license"])
        .withColumn("idf", max_idf - log1p(count("*").over(Window.partitionBy("term"))))
        .withColumn("unit", _l2_normalize(col("tf") * col("idf"), ["template"]))
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "unit")).alias("postings"))
    )
    tf_idf = col("tf") * coalesce("idf", max_idf)
    shared_terms = (
        _compute_term_frequencies(passages, key)
        .join(store(template_terms, "template-terms"), "term", "left")
        .select(*key, "postings", _l2_normalize(tf_idf, key).alias("own_unit"))
        .select(*key, "own_unit", inline("postings"))
    )
    similarities = shared_terms.groupBy(*key, "template", "license").agg(
        F.round(F.sum(col("own_unit") * col("unit")), 6).alias("similarity")
    )
    return similarities.groupBy(*key).agg(
        min_by("license", struct(-col("similarity"), "license")).alias("license"),
        F.max("similarity").alias("similarity"),
    )


def _extract_passages() -> Column:
    """Extract candidate passages from lowercase `text` and, for license files, `paragraphs`."""
    text = col("text")
    fragments = concat(
        regexp_extract_all(text, lit(_BLOCK_COMMENT_PATTERN), 0),
        split(text, _UNCOMMENTED_LINE_PATTERN),
        split(text, _SENTENCE_END_PATTERN),
    )
    license_file_passages = array_prepend(
        flatten(transform("paragraphs", _expand_to_section)), text
    )
    keyword_passages = when(
        _has_license_keyword(text), F.filter(fragments, _has_license_keyword)
    )
    return array_distinct(
        flatten(array_compact(array(license_file_passages, keyword_passages)))
    )


def _expand_to_section(paragraph: Column, place: Column) -> Column:
    """Return the paragraph and, if it has a license keyword, the section that starts with it.

    Such a paragraph may begin one of several licenses bundled in the same file.
    """
    lookahead_text = array_join(
        F.slice("paragraphs", place + 1, _SECTION_PARAGRAPHS), "\n\n"
    )
    section = regexp_extract(lookahead_text, _UP_TO_DISCLAIMER_PATTERN, 0)
    return when(_has_license_keyword(paragraph), array(section, paragraph)).otherwise(
        array(paragraph)
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in _LICENSE_KEYWORDS))


def _compute_term_frequencies(passages: DataFrame, key: list[str]) -> DataFrame:
    """Return `term` and `tf` for each key.

    "GPLv3", "GPL-3.0" and "GPL version 3" normalize to the same terms.
    """
    normalized_spelling = replace("text", lit("licence"), lit("license"))
    normalized_spelling = replace(
        normalized_spelling, lit("noderivs"), lit("noderivatives")
    )
    normalized_text = regexp_replace(
        normalized_spelling, r"(?:version|v\.?) ?(?=\d)|(?<=\d)\.0\b", " "
    )
    words = regexp_extract_all(normalized_text, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with("words", next_words, lambda a, b: concat(a, lit(" "), b))
    return (
        passages.select(*key, words.alias("words"))
        .select(*key, explode(concat("words", array_compact(bigrams))).alias("term"))
        .groupBy(*key, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _l2_normalize(weight: Column, key: list[str]) -> Column:
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*key)))


def _folder_segments() -> Column:
    """Return the folder names in `path`, from the root down."""
    segments = split("path", "/")
    return array_remove(array_remove(F.slice(segments, 1, size(segments) - 1), ""), ".")


def _folder_join_key(folder: Column | str) -> Column:
    """Build a null-safe (repo, folder) join key. Nulls compare equal inside a struct."""
    return struct("repo", array_join(folder, "/").alias("folder"))


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return the nearest license (`above`) for each folder (`place`) covered by a license file."""
    precedence = struct(col("own.license") == UNRECOGNISED, "path", "own")
    folder_licenses = (
        file_licenses.where("governs")
        .groupBy(_folder_join_key("folder").alias("ancestor"))
        .agg(min_by("own", precedence).alias("above"))
    )
    ancestors = (
        file_licenses.select("repo", "folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), array_size("folder"))))
        .select(
            _folder_join_key("folder").alias("place"),
            _folder_join_key(F.slice("folder", 1, col("depth"))).alias("ancestor"),
            "depth",
        )
    )
    return (
        ancestors.join(store(folder_licenses, "license-files"), "ancestor")
        .groupBy("place")
        .agg(max_by("above", "depth").alias("above"))
    )

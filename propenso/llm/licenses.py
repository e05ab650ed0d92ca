"""Detect the license of every file in a directory tree using only built-in Spark functions.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. IDF is computed from the license templates, so a file's score does not
depend on other files. Files without a notice inherit from the nearest directory with a license file.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from propenso.functions.sql import literal
from propenso.llm.frames import salted_left_join, staged
from propenso.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from propenso.runtime import create_local_dataframe

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[a-z0-9-]+(\.[0-9]+)*)?(\.(txt|md|rst))?$"
)

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.[0-9]+)*"
# Larger than any coverage error caused by rounding or summation order.
_ROUNDING_TOLERANCE = 1e-6


def scan_licenses(
    files: DataFrame,
    threshold: float = 0.6,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the license for each row of `doc_id`, `path` (slash-separated) and `text`.

    Returns `doc_id`, `path`, `license`, `similarity`, the `license_path` of the declaring file, and
    `inherited`, which is true if that is another file. The last four are null without a license.

    Any line or paragraph containing one of the `keywords` is a candidate notice, and license files
    are also scored as a whole. The best match at or above `threshold` is selected, with ties broken
    by license name. Any license takes precedence over a bare "All rights reserved". A license file
    that matches no template is reported as `NOASSERTION`, which is also inherited.

    If no candidate matches a license, each template is also aligned with the text at every keyword
    they share, so a notice is detected regardless of how much text surrounds it.

    Files with null or empty text can only inherit a license; files with a null path cannot inherit.
    Rows with the same id and path count as one file and each get its result. Empty input returns
    no rows.
    """
    rows = files.select(struct("doc_id", "path").alias("file"), "text")
    rows = rows.withColumn(
        "governs", col("file.path").rlike(LICENSE_FILE_PATTERN).eqNullSafe(True)
    )
    file_index = staged(
        rows.select("file", "governs", _get_directory("file.path").alias("directory"))
    )
    count = file_index.count()
    declared_licenses = staged(
        _find_declared_licenses(rows, templates, keywords, threshold)
    )
    file_licenses = file_index.join(declared_licenses, "file", "left")

    license_info = struct(
        coalesce("rank", lit(2)).alias("rank"),
        (-col("similarity")).alias("distance"),
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        "similarity",
        "file.path",
    )
    license_files_by_dir = file_licenses.filter("governs").groupBy(
        col("directory").alias("ancestor")
    )
    inherited_licenses = _find_inherited_licenses(
        file_index, license_files_by_dir.agg(F.min(license_info).alias("terms")), count
    )
    has_own_license = "governs OR license IS NOT NULL"
    return salted_left_join(
        file_licenses, inherited_licenses, "directory", count
    ).selectExpr(
        "file.*",
        f"if({has_own_license}, coalesce(license, '{UNRECOGNISED}'), terms.license) AS license",
        f"if({has_own_license}, similarity, terms.similarity) AS similarity",
        f"if({has_own_license}, file.path, terms.path) AS license_path",
        f"CASE WHEN {has_own_license} THEN false WHEN terms IS NOT NULL THEN true END AS inherited",
    )


def _get_directory(path: str) -> Column:
    """Return the normalized parent directory of a path, or an empty string for the root."""
    segments = split(regexp_replace(path, "[^/]*$", ""), "/")
    return array_join(F.filter(segments, lambda name: ~name.isin("", ".")), "/")


def _find_inherited_licenses(
    file_index: DataFrame, directory_licenses: DataFrame, count: int
) -> DataFrame:
    """Return the `terms` of the nearest licensed `ancestor` of each `directory`, including itself."""
    ancestors = (
        file_index.select("directory")
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(split(directory, '/')))) AS depth")
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    licensed_ancestors = salted_left_join(
        ancestors, directory_licenses, "ancestor", count
    ).filter("terms IS NOT NULL")
    return licensed_ancestors.groupBy("directory").agg(
        max_by("terms", "depth").alias("terms")
    )


def _find_declared_licenses(
    rows: DataFrame,
    templates: Sequence[tuple[str, str]],
    keywords: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return `license`, `similarity` and `rank` (lower is better) per `file` declaring a license."""
    template_rows = [
        (index, name, text.lower()) for index, (name, text) in enumerate(templates)
    ]
    table = create_local_dataframe(
        rows.sparkSession, template_rows, "template int, license string, text string"
    )
    table = table.coalesce(1).withColumn("width", size(_extract_words()))
    postings = _build_postings(table, templates)

    # Wrap the text in a one-element array so it is lowercased once rather than once per keyword.
    has_keyword = exists(
        array(lower("text")), lambda text: _contains_keyword(text, keywords)
    )
    candidate_files = rows.filter(col("governs") | has_keyword).withColumn(
        "text", lower("text")
    )
    # Exploding texts into terms multiplies their size, so Spark must not coalesce partitions that
    # look small now. Partition by file to avoid shuffles in later steps.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passages = _extract_passages(
        candidate_files.repartition(num_partitions, "file"), keywords
    )
    passage_matches = staged(
        _select_best_matches(
            _matches(passages, postings, templates, threshold), -col("similarity")
        )
    )

    unmatched_files = candidate_files.join(
        passage_matches.filter("rank = 0"), "file", "anti"
    ).repartition(num_partitions, "file")
    windows = _covering(
        _extract_keyword_windows(unmatched_files, table, keywords), postings, threshold
    )
    window_matches = _matches(windows, postings, templates, threshold)
    # Windows are sized to their template, so also require coverage to reject partial matches such
    # as "all rights of". One template may contain another, so prefer the highest evidence.
    window_matches = _select_best_matches(
        window_matches.filter(col("coverage") >= threshold), -col("evidence")
    )
    all_matches = passage_matches.withColumn("cut", lit(False)).unionByName(
        window_matches.withColumn("cut", lit(True))
    )
    return _select_best_matches(all_matches, col("cut"))


def _contains_keyword(lowercase_text: Column, keywords: Sequence[str]) -> Column:
    return reduce(
        or_, (lowercase_text.contains(keyword.lower()) for keyword in keywords)
    )


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(_WORD_PATTERN), 0)


def _extract_passages(rows: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Extract numbered lines, paragraphs and license files to match to templates of any `width`."""
    text = col("text")
    # A paragraph ends at a line that is blank or contains only comment markers.
    segments = concat(split(text, r"\n"), split(text, r"\n[ \t\r#*/;-]*\n"))
    license_file_text = F.filter(array(text), lambda _: col("governs"))
    passages = array_union(
        F.filter(segments, lambda segment: _contains_keyword(segment, keywords)),
        license_file_text,
    )
    numbered_passages = rows.select(
        "file", posexplode(passages).alias("passage", "text")
    )
    return numbered_passages.withColumn("width", lit(None).cast("int"))


def _extract_keyword_windows(
    rows: DataFrame, templates: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Extract windows of `width` words by aligning each template with the text at shared keywords."""
    # Each word of a multi-word keyword is a separate alignment anchor.
    stems = array_distinct(
        regexp_extract_all(lit(" ".join(keywords).lower()), lit(_WORD_PATTERN), 0)
    )
    anchors = templates.select(
        "width", posexplode(_extract_words()).alias("lead", "word")
    )
    anchors = anchors.withColumn("stem", explode(stems)).filter("contains(word, stem)")
    alignments = anchors.select("stem", "lead", "width").distinct()
    max_width = templates.agg(F.max("width")).first()[0] or 0

    def get_keyword_context(word: Column, index: Column) -> Column:
        num_before = least(index, lit(max_width))
        context_words = F.slice("words", index - num_before + 1, num_before + max_width)
        context = struct(
            word.alias("word"), num_before.alias("before"), context_words.alias("near")
        )
        return when(exists(stems, lambda stem: word.contains(stem)), context)

    contexts = array_compact(transform("words", get_keyword_context))
    occurrences = rows.select("file", _extract_words().alias("words"))
    occurrences = occurrences.select(
        "file", posexplode(contexts).alias("site", "found")
    )
    contains_stem = expr("contains(found.word, stem)")
    start_expr = "greatest(found.before - lead, 0)"
    return occurrences.join(broadcast(alignments), contains_stem).selectExpr(
        "file",
        "struct(site, stem, lead, width) AS passage",
        "width",
        f"array_join(slice(found.near, {start_expr} + 1, width), ' ') AS text",
    )


def _covering(windows: DataFrame, postings: DataFrame, threshold: float) -> DataFrame:
    """Keep windows whose coverage of any template of the same `width` meets the threshold.

    Other windows cannot be notices, and scoring each would produce a row per term and template.
    """
    term_weights = postings.selectExpr("term", "inline(postings)")
    component_expr = "struct(concat(' ', term, ' ') AS term, weight * weight AS share)"
    vectors = term_weights.groupBy("fits", "template").agg(
        expr(f"collect_list({component_expr}) AS vector")
    )
    vectors_by_width = vectors.groupBy("fits").agg(
        collect_list("vector").alias("vectors")
    )
    coverage_expr = "aggregate(vector, 0D, (sum, part) -> sum + if(contains(own, part.term), part.share, 0))"
    meets_threshold = f"exists(vectors, vector -> {coverage_expr} >= {literal(threshold - _ROUNDING_TOLERANCE)})"
    # Wrap the window text in a one-element array so it is built once rather than once per term.
    join_condition = f"width = fits AND exists(array(concat(' ', text, ' ')), own -> {meets_threshold})"
    return windows.join(broadcast(vectors_by_width), expr(join_condition), "semi")


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled frequency `tf` of each unigram and bigram `term` per lowercase text."""
    words = passages.select(*keys, _extract_words().alias("words"))
    bigrams_expr = (
        "transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))"
    )
    terms = words.selectExpr(
        *keys, f"explode(array_compact(concat(words, {bigrams_expr}))) AS term"
    )
    return terms.groupBy(*keys, "term").agg((1 + log(F.count("*"))).alias("tf"))


def _build_postings(
    table: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index from each `term` to its `idf` and L2-normalized template weights."""
    terms = _compute_term_frequencies(table, "template", "license", "width")
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    terms_with_idf = terms.withColumn("idf", _idf(doc_freq, templates))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    posting = struct(
        "template", (weight / norm).alias("weight"), col("width").alias("fits")
    )
    term_postings = terms_with_idf.withColumn("posting", posting)
    return term_postings.groupBy("term", "idf").agg(
        collect_list("posting").alias("postings")
    )


def _idf(doc_freq: Column, templates: Sequence[tuple[str, str]]) -> Column:
    return log(1 + len(dict(templates)) / doc_freq)


def _matches(
    passages: DataFrame,
    postings: DataFrame,
    templates: Sequence[tuple[str, str]],
    threshold: float,
) -> DataFrame:
    """Return passage-template pairs with `similarity` >= `threshold`, with `license` and `rank`.

    `evidence` is the scalar projection of the passage vector onto the template vector. `coverage`
    is the fraction of the template's squared norm contributed by terms present in the passage.
    """
    terms = _compute_term_frequencies(passages, "file", "passage", "width")
    terms = terms.join(broadcast(postings), "term", "left")
    # Out-of-vocabulary terms only add to the norm. Weight them as if half the licenses used them.
    default_idf = _idf(lit(max(len(dict(templates)) / 2, 1)), templates)
    terms = terms.withColumn("own", col("tf") * coalesce("idf", default_idf))
    # Treat the passage as template -1 so its squared norm is computed with the other dot products.
    self_posting = "array(named_struct('template', -1, 'weight', own, 'fits', width))"
    matching_postings = (
        "if(width IS NULL, postings, filter(postings, posting -> posting.fits = width))"
    )
    term_weights = terms.selectExpr(
        "*",
        f"inline(coalesce(concat({self_posting}, {matching_postings}), {self_posting}))",
    )
    dot_products = term_weights.groupBy("file", "passage", "template").agg(
        expr("sum(own * weight) AS dot"),
        expr("round(sum(weight * weight), 9) AS coverage"),
    )
    squared_norm = "max(if(template < 0, dot, 0)) OVER (PARTITION BY file, passage)"
    scores = dot_products.selectExpr(
        "*",
        f"round(dot / sqrt({squared_norm}), 9) AS similarity",
        "round(dot, 9) AS evidence",
    )

    license_names = lit([name for name, _ in templates])
    matches = scores.filter((col("template") >= 0) & (col("similarity") >= threshold))
    matches = matches.withColumn("license", get(license_names, "template"))
    return matches.withColumn(
        "rank", (col("license") == ALL_RIGHTS_RESERVED).cast("int")
    )


def _select_best_matches(matches: DataFrame, order: Column) -> DataFrame:
    """Select the top match per file, ordered by `rank`, `order` and license name."""
    best_match = F.min(struct("rank", order, "license", "similarity")).alias("best")
    best_per_file = matches.groupBy("file").agg(best_match)
    return best_per_file.select("file", "best.rank", "best.license", "best.similarity")

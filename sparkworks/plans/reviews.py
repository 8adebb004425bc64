"""Review export: typing, calendar features, profiling, preparation and text features.

The export is headerless CSV with nine text fields ``_c0`` .. ``_c8`` (review
id, useful votes, time, funny votes, business id, stars, text, cool votes, user
id). Preparation follows a fixed order: type and drop unusable rows, derive
calendar features, fit the part-of-day index and the median fill values on
those rows, fill, then apply the range filters. The fitted state is saved so
that batch and stream scoring prepare rows the same way.

Everything here is a projection or an aggregate with small partial state; the
only shuffles are the aggregates themselves, the review dedup (hash-partitioned
by review id) and the term joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkworks.functions.parsing import parse_int_truncated, parse_timestamp_exact
from sparkworks.functions.timeofday import day_part, is_weekend
from sparkworks.operators import stats
from sparkworks.operators.cooccurrence import closest_items
from sparkworks.operators.filters import filter_ranges
from sparkworks.operators.joins import join_keyed
from sparkworks.session import fresh_dir
from sparkworks.sources.datasets import replace_dataset
from sparkworks.sources.tables import read_table

RAW_COLUMNS = [f"_c{i}" for i in range(9)]
# The export's declared schema: every field arrives as text.
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
COUNT_COLUMNS = ["_c1", "_c3", "_c7"]
# Columns whose nulls are filled with the lower median of the typed rows.
FILL_COLUMNS = ["_c1", "_c3", "rating", "_c7", "year", "month", "day_of_week"]
PREPARED_COLUMNS = ["_c1", "_c3", "rating", "review", "_c7", "year", "day_of_week", "is_weekend",
                    "part_of_day", "month"]
# Numeric columns of the prepared table, for profiling and correlation.
FEATURE_COLUMNS = ["_c1", "_c3", "rating", "_c7", "year", "day_of_week", "is_weekend", "part_of_day", "month"]
# Inclusive range rules applied after filling: (low, high), None = open.
DEFAULT_BOUNDS = {"rating": (0, 5), "_c1": (0, None), "_c3": (0, None), "_c7": (0, None)}
DEFAULT_PAIRS = [("rating", "_c1"), ("rating", "_c3"), ("rating", "_c7"), ("rating", "part_of_day"),
                 ("_c1", "_c7")]

# English stop words removed from review tokens.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is",
              "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there",
              "these", "they", "this", "to", "was", "will", "with"]
# Token separators: every character that is not a Unicode letter or digit.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


# CSV settings that make a write and a read lossless: quotes are doubled, blanks
# kept, records end in a line feed (so a lone carriage return inside text is
# data, not a line break), a null is an unquoted empty field and an empty string
# is a quoted one. Reading marks nothing else as null.
CSV_WRITE_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "lineSep": "\n"}
CSV_READ_OPTIONS = {"multiLine": "true", "escape": '"', "lineSep": "\n", "nullValue": "\u0000\u0001"}


def read_export(spark: SparkSession, path: str, header: bool = False, schema=None) -> DataFrame:
    """A CSV dataset written by this module, every field as text unless a schema
    is given; quoted multi-line text is allowed."""
    return (spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower())
            .schema(schema or RAW_SCHEMA).csv(path))


def type_reviews(raw: DataFrame) -> DataFrame:
    """Raw text fields to types; rows without a usable rating or text are dropped.

    Counts and stars are read as decimal numbers truncated toward zero into 32
    bits (``4.0`` is 4, ``1e2`` is 100, junk is null); the time must be exactly
    ``yyyy-MM-dd HH:mm:ss``.
    """
    typed = raw.select(
        "_c0", parse_int_truncated("_c1").alias("_c1"), parse_timestamp_exact("_c2").alias("review_time"),
        parse_int_truncated("_c3").alias("_c3"), "_c4", parse_int_truncated("_c5").alias("rating"),
        F.col("_c6").alias("review"), parse_int_truncated("_c7").alias("_c7"), "_c8")
    return typed.where(F.col("rating").isNotNull() & F.col("review").isNotNull())


def calendar_features(typed: DataFrame) -> DataFrame:
    """Typed rows plus hour, year, month, day_of_week, category and is_weekend."""
    t = F.col("review_time")
    return typed.withColumns({
        "hour": F.hour(t), "year": F.year(t), "month": F.month(t), "day_of_week": F.dayofweek(t),
        "category": day_part(t), "is_weekend": is_weekend(t)})


def part_of_day_index(features: DataFrame) -> DataFrame:
    """``(category, n, part_of_day)``: category frequency rank, most frequent 0.0,
    ties by name. At most four categories exist, so the ranking window is tiny."""
    counts = features.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("category"))) - 1
    return counts.select("category", "n", rank.cast("double").alias("part_of_day"))


def fit_preparation(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fitted preparation state: the part-of-day index and the lower-median
    fill value of each filled column, both over all typed rows."""
    feats = calendar_features(typed)
    return part_of_day_index(feats), stats.lower_medians(feats, FILL_COLUMNS)


def save_preparation(index: DataFrame, fills: DataFrame, path: str) -> None:
    """The fitted state at ``path``; that of an earlier run is replaced."""
    for name, state in (("part_of_day_index", index), ("fill_values", fills)):
        replace_dataset(state.sparkSession, f"{path}/{name}", state.write.parquet)


def load_preparation(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/part_of_day_index"), spark.read.parquet(f"{path}/fill_values")


def apply_preparation(typed: DataFrame, index: DataFrame, fills: DataFrame,
                      keep: list[str] | None = None, bounds: dict | None = None) -> DataFrame:
    """Prepared rows: calendar features, part-of-day index, nulls filled, range filters.

    The state is at most four categories and seven fill values; it is read to
    the driver once and applied as literals, so preparation is a pure projection
    that also runs on a stream.
    """
    idx = {r["category"]: r["part_of_day"] for r in index.collect()}
    fill = {r["column_name"]: r["fill_value"] for r in fills.collect()}
    feats = calendar_features(typed)
    lookup = F.create_map(*[x for k, v in sorted(idx.items()) for x in (F.lit(k), F.lit(float(v)))]) \
        if idx else F.create_map().cast("map<string,double>")
    filled = feats.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(fill.get(c)).cast("int")) for c in FILL_COLUMNS},
        "part_of_day": F.element_at(lookup, F.col("category")) if idx else F.lit(None).cast("double"),
    })
    kept = filter_ranges(filled, DEFAULT_BOUNDS if bounds is None else bounds)
    return kept.select(*(keep or []), *PREPARED_COLUMNS)


def prepare(typed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    index, fills = fit_preparation(typed)
    return apply_preparation(typed, index, fills, keep)


def write_prepared_csv(prepared: DataFrame, dst: str) -> None:
    """Put a CSV dataset with header, whose quoted, multi-line text reads back
    unchanged, at ``dst``. One that is there already is replaced once the new one is complete."""
    write = prepared.write.options(**CSV_WRITE_OPTIONS).option("header", "true")
    replace_dataset(prepared.sparkSession, dst, write.csv)


def review_tokens_of(typed: DataFrame) -> DataFrame:
    """``(_c0, tokens)`` per distinct review: lower-cased text split at
    non-letter, non-digit characters, empty pieces and stop words removed."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    pieces = F.split(F.lower(F.col("review")), TOKEN_SEPARATOR)
    tokens = F.filter(pieces, lambda t: (t != F.lit("")) & ~F.array_contains(stop, t))
    # Rows sharing a review id are copies, so deduplicating the projected id
    # and text is a hash aggregate that also drops copies before the shuffle.
    return typed.select("_c0", "review").distinct().select("_c0", tokens.alias("tokens"))


def term_counts_of(tokens: DataFrame) -> DataFrame:
    """``(_c0, term, n)``: occurrences of each term in each review."""
    return (tokens.select("_c0", F.explode("tokens").alias("term"))
            .groupBy("_c0", "term").agg(F.count(F.lit(1)).alias("n")))


def document_frequency_of(tokens: DataFrame) -> DataFrame:
    """``(term, df, idf)`` with idf = ln((N + 1) / (df + 1)), N = reviews."""
    n_docs = tokens.select(F.count(F.lit(1))).scalar()
    per_term = (tokens.select("_c0", F.explode(F.array_distinct("tokens")).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return per_term.select("term", "df", F.ln((n_docs + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf_of(tokens: DataFrame) -> DataFrame:
    """``(_c0, term, tfidf)`` = term count x idf, joined on the term text."""
    return (join_keyed(term_counts_of(tokens), document_frequency_of(tokens), "term")
            .select("_c0", "term", (F.col("n") * F.col("idf")).alias("tfidf")))


# Registered jobs over the stored export.

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_reviews(read_table(spark, data_dir, "reviews_raw"))


def review_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review fields cast to types; rows without rating or text dropped."""
    return _typed(spark, data_dir)


def review_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each distinct review's time."""
    feats = calendar_features(_typed(spark, data_dir))
    return feats.select("_c0", "hour", "year", "month", "day_of_week", "category", "is_weekend").distinct()


def review_part_of_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of the part-of-day category over all typed rows."""
    return part_of_day_index(calendar_features(_typed(spark, data_dir)))


def review_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every raw column, with the row count."""
    return stats.null_profile(read_table(spark, data_dir, "reviews_raw"), RAW_COLUMNS)


def review_fill_values(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The saved median fill values of preparation."""
    index, fills = fit_preparation(_typed(spark, data_dir))
    path = state_dir or fresh_dir(spark, "review-prep-state")
    save_preparation(index, fills, path)
    return spark.read.parquet(f"{path}/fill_values")


def review_prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten model-ready columns, written as CSV with the fitted state beside it."""
    typed = _typed(spark, data_dir)
    index, fills = fit_preparation(typed)
    out = out_dir or fresh_dir(spark, "review-prepared")
    save_preparation(index, fills, f"{out}/state")
    index, fills = load_preparation(spark, f"{out}/state")
    prepared = apply_preparation(typed, index, fills)
    write_prepared_csv(prepared, f"{out}/csv")
    return prepared


def review_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before typing, after typing and after the range filters, as one row."""
    raw = read_table(spark, data_dir, "reviews_raw")
    typed = type_reviews(raw)
    counted = [(raw, "n_raw"), (typed, "n_typed"), (prepare(typed), "n_final")]
    return spark.range(1).select(*[d.select(F.count(F.lit(1))).scalar().alias(n) for d, n in counted])


def review_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared reviews per rating, by rating."""
    return (prepare(_typed(spark, data_dir)).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def review_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the numeric columns, one pass."""
    return stats.approx_medians(calendar_features(_typed(spark, data_dir)), FILL_COLUMNS)


def review_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the prepared features."""
    return stats.pearson_matrix(prepare(_typed(spark, data_dir)), FEATURE_COLUMNS)


def review_pair_correlation(spark: SparkSession, data_dir: str,
                            pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson correlation of chosen prepared column pairs."""
    return stats.pearson_pairs(prepare(_typed(spark, data_dir)), pairs or DEFAULT_PAIRS)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each review, stop words removed."""
    return review_tokens_of(_typed(spark, data_dir))


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of words per review."""
    return term_counts_of(review_tokens_of(_typed(spark, data_dir)))


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf per term."""
    return document_frequency_of(review_tokens_of(_typed(spark, data_dir)))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per review and term."""
    return tfidf_of(review_tokens_of(_typed(spark, data_dir)))


def rating_by_business(typed: DataFrame) -> DataFrame:
    """``(business_id, n_reviews, mean_rating, n_low, n_high)`` over distinct
    typed reviews: low is rating 1-2, high 4-5. Copies are dropped with a hash
    aggregate first; the per-business counts then combine inside each task, so
    a business with a tenth of all reviews adds no skew."""
    reviews = typed.select("_c0", "_c4", "rating").distinct()
    return reviews.groupBy(F.col("_c4").alias("business_id")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating").between(1, 2)).alias("n_low"),
        F.count_if(F.col("rating").between(4, 5)).alias("n_high"))


def review_rating_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean rating and low/high counts per business."""
    return rating_by_business(_typed(spark, data_dir))


def top_terms_by_rating(typed: DataFrame, k: int = 10) -> DataFrame:
    """``(rating, rank, term, n)``: the ``k`` most used terms among distinct
    reviews of each rating, ties by term. Counts combine per task before the
    shuffle, and the rank filter lets Spark keep only the top ``k`` rows per
    rating inside each task before the final ranking, so a rating with most of
    the reviews sends no more than the others."""
    reviews = typed.select("_c0", "review", "rating").distinct()
    tokens = review_tokens_of(reviews).join(reviews.select("_c0", "rating").distinct(), "_c0")
    counts = (tokens.select("rating", F.explode("tokens").alias("term"))
              .groupBy("rating", "term").agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("rating").orderBy(F.desc("n"), F.asc("term"))))
    return ranked.where(F.col("rank") <= k).select("rating", F.col("rank").cast("int").alias("rank"), "term", "n")


def review_top_terms_by_rating(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most used terms of each rating."""
    return top_terms_by_rating(_typed(spark, data_dir), k)


def similar_businesses(raw: DataFrame, k: int = 10) -> DataFrame:
    """For each business, the ``k`` others whose reviewers overlap most with its own."""
    return closest_items(raw.select("_c4", "_c8"), "_c4", "_c8", k).select(
        F.col("item").alias("business_id"), "rank", F.col("similar").alias("similar_id"), "n_shared", "similarity")


def review_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses to recommend beside each one, by common reviewers."""
    return similar_businesses(read_table(spark, data_dir, "reviews_raw"))


REVIEW_SIMILAR_BUSINESSES_SQL = """
WITH p AS (SELECT DISTINCT _c4 AS b, _c8 AS u FROM reviews_raw WHERE _c8 IS NOT NULL),
n AS (SELECT b, count(*) AS n FROM p GROUP BY b),
s AS (SELECT x.b AS a, y.b AS b, count(*) AS n_shared FROM p x JOIN p y ON x.u = y.u AND x.b <> y.b GROUP BY ALL),
r AS (
    SELECT a, s.b, n_shared, n_shared / (na.n + nb.n - n_shared) AS similarity
    FROM s JOIN n na ON na.b = a JOIN n nb ON nb.b = s.b)
SELECT a AS business_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INTEGER) AS rank,
       b AS similar_id, n_shared, similarity
FROM r QUALIFY rank <= 10
"""


def write_export_csv(raw: DataFrame, dst: str) -> None:
    """Put a headerless CSV dataset at ``dst`` that reads back field for field with
    ``read_export``: nulls, empty strings, blanks, quotes, commas and line
    breaks inside text all survive. One that is there already is replaced once the
    new one is complete."""
    write = raw.write.options(**CSV_WRITE_OPTIONS).option("header", "false")
    replace_dataset(raw.sparkSession, dst, write.csv)


def review_csv_roundtrip(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """The raw export written as CSV and read back by position."""
    out = dst or fresh_dir(spark, "review-csv")
    write_export_csv(read_table(spark, data_dir, "reviews_raw").select(*RAW_COLUMNS), out)
    return read_export(spark, out)


# DuckDB statements stating what the review queries return, over the stored tables.

def _int_rule(c: str) -> str:
    num = r"'^[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$'"
    d = f"TRY_CAST(regexp_extract({c}, {num}, 1) AS DOUBLE)"
    return (f"CASE WHEN regexp_matches({c}, {num}) AND {d} > -2147483649.0 AND {d} < 2147483648.0 "
            f"THEN CAST(trunc({d}) AS INTEGER) END")


_TYPED_CTE = f"""
WITH typed AS (
  SELECT * FROM (
    SELECT _c0, {_int_rule('_c1')} AS _c1,
      CASE WHEN regexp_full_match(_c2, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime(_c2, '%Y-%m-%d %H:%M:%S') END AS review_time,
      {_int_rule('_c3')} AS _c3, _c4, {_int_rule('_c5')} AS rating, _c6 AS review,
      {_int_rule('_c7')} AS _c7, _c8
    FROM reviews_raw)
  WHERE rating IS NOT NULL AND review IS NOT NULL
), feats AS (
  SELECT *, CAST(hour(review_time) AS INTEGER) AS hour, CAST(year(review_time) AS INTEGER) AS year,
    CAST(month(review_time) AS INTEGER) AS month, CAST(dayofweek(review_time) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN hour(review_time) BETWEEN 6 AND 11 THEN 'morning'
         WHEN hour(review_time) BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN hour(review_time) BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS category,
    CASE WHEN dayofweek(review_time) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM typed
), pod AS (
  SELECT category, CAST(count(*) AS BIGINT) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS part_of_day
  FROM feats GROUP BY category
), fills AS (
  SELECT {', '.join(f'CAST(quantile_disc({c}, 0.5) AS INTEGER) AS f{c}' for c in FILL_COLUMNS)} FROM feats
), prepared AS (
  SELECT {', '.join(f'coalesce(f.{c}, fills.f{c}) AS {c}' for c in FILL_COLUMNS)},
    f.review, f.is_weekend, pod.part_of_day
  FROM feats f CROSS JOIN fills LEFT JOIN pod ON f.category = pod.category
), final AS (
  SELECT {', '.join(PREPARED_COLUMNS)} FROM prepared
  WHERE rating BETWEEN 0 AND 5 AND _c1 >= 0 AND _c3 >= 0 AND _c7 >= 0
), tokens AS (
  SELECT _c0, list_filter(regexp_split_to_array(lower(review), '[^\\p{{L}}\\p{{N}}]+'),
    lambda t: t <> '' AND NOT list_contains([{', '.join(repr(w) for w in STOP_WORDS)}], t)) AS tokens
  FROM (SELECT DISTINCT ON (_c0) * FROM typed)
), term_counts AS (
  SELECT _c0, term, CAST(count(*) AS BIGINT) AS n FROM (SELECT _c0, unnest(tokens) AS term FROM tokens)
  GROUP BY _c0, term
), doc_freq AS (
  SELECT term, CAST(count(DISTINCT _c0) AS BIGINT) AS df,
    ln(((SELECT count(*) FROM tokens) + 1) / (count(DISTINCT _c0) + 1)) AS idf
  FROM term_counts GROUP BY term
)
"""


REVIEW_TYPED_SQL = _TYPED_CTE + "SELECT _c0, _c1, review_time, _c3, _c4, rating, review, _c7, _c8 FROM typed"
REVIEW_CALENDAR_FEATURES_SQL = _TYPED_CTE + """
SELECT DISTINCT ON (_c0) _c0, hour, year, month, day_of_week, category, is_weekend FROM feats
"""
REVIEW_PART_OF_DAY_INDEX_SQL = _TYPED_CTE + "SELECT * FROM pod"
REVIEW_FILL_VALUES_SQL = _TYPED_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, f{c} AS fill_value FROM fills" for c in FILL_COLUMNS)
REVIEW_PREPARE_SQL = _TYPED_CTE + "SELECT * FROM final"
REVIEW_CLEANING_COUNTS_SQL = _TYPED_CTE + """
SELECT (SELECT count(*) FROM reviews_raw) AS n_raw, (SELECT count(*) FROM typed) AS n_typed,
       (SELECT count(*) FROM final) AS n_final
"""
REVIEW_CLASS_COUNTS_SQL = _TYPED_CTE + "SELECT rating, CAST(count(*) AS BIGINT) AS n FROM final GROUP BY rating"
REVIEW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM reviews_raw" for c in RAW_COLUMNS)
REVIEW_FEATURE_CORRELATION_SQL = _TYPED_CTE + stats.pearson_sql([(a, b) for a in FEATURE_COLUMNS for b in FEATURE_COLUMNS], "final")
REVIEW_PAIR_CORRELATION_SQL = _TYPED_CTE + stats.pearson_sql(DEFAULT_PAIRS, "final")
REVIEW_TOKENS_SQL = _TYPED_CTE + "SELECT * FROM tokens"
REVIEW_TERM_COUNTS_SQL = _TYPED_CTE + "SELECT * FROM term_counts"
REVIEW_DOCUMENT_FREQUENCY_SQL = _TYPED_CTE + "SELECT * FROM doc_freq"
REVIEW_TFIDF_SQL = _TYPED_CTE + """
SELECT t._c0, t.term, t.n * d.idf AS tfidf FROM term_counts t JOIN doc_freq d ON t.term = d.term
"""
REVIEW_CSV_ROUNDTRIP_SQL = "SELECT _c0, _c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8 FROM reviews_raw"
REVIEW_RATING_BY_BUSINESS_SQL = _TYPED_CTE + """
SELECT _c4 AS business_id, CAST(count(*) AS BIGINT) AS n_reviews, avg(rating) AS mean_rating,
  CAST(count(*) FILTER (WHERE rating BETWEEN 1 AND 2) AS BIGINT) AS n_low,
  CAST(count(*) FILTER (WHERE rating BETWEEN 4 AND 5) AS BIGINT) AS n_high
FROM (SELECT DISTINCT _c0, _c4, rating FROM typed) GROUP BY _c4
"""
REVIEW_TOP_TERMS_BY_RATING_SQL = _TYPED_CTE + """
, rated AS (SELECT DISTINCT _c0, rating FROM typed)
SELECT rating, CAST(rk AS INTEGER) AS rank, term, n FROM (
  SELECT r.rating, t.term, CAST(count(*) AS BIGINT) AS n,
    row_number() OVER (PARTITION BY r.rating ORDER BY count(*) DESC, t.term) AS rk
  FROM (SELECT _c0, unnest(tokens) AS term FROM tokens) t JOIN rated r USING (_c0)
  GROUP BY r.rating, t.term) WHERE rk <= 10
"""

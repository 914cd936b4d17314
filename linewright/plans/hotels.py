"""Hotel listing jobs: clean, deduplicate, validate, summarise and rank hotel export lines.

Input is the raw ``hotel_lines`` table: one comma-separated, unquoted export
line per row, headers and blank lines included.  Fields are read by position
(see :mod:`linewright.functions.fields`): 3 province, 4 city, 7 star,
9 rooms, 11 grade (user rating), 12 reviews, 14 bookings, 23 rejected orders.

*Records* are the lines that are neither blank nor headers (field 11 exactly
``grade``).  Numbers are plain decimal ASCII with an optional sign; a grade may
also have a fraction or be ``NaN``.  Anything else, and an empty or absent
field, is a missing value.

Every keep/drop rule here depends only on the line text, so it commutes with
deduplication.  Jobs that output distinct kept lines filter first and then
deduplicate only the survivors, so the shuffle carries kept lines only; the
audits, which count over all distinct lines, shuffle a digest of each line with
the rules' verdicts on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewright.functions import (
    double_text,
    empty_to_null,
    field,
    field_text,
    grade_decimal,
    is_blank,
    is_integer_text,
    join_text,
    parse_grade,
    parse_integer,
)
from linewright.operators import (
    above,
    allowed,
    below,
    dedupe_rows,
    drop_header_rows,
    drop_sparse_records,
    drop_sparse_rows,
    exact_mean,
    extremes,
    fill_missing,
    is_label,
    keep_allowed,
    missing_values,
    number_rows,
    present_keep,
    rank_descending,
    removal_audit,
    require_fields,
    sparse_keep,
    spotlight,
    summarize,
    top_k,
    validation_audit,
)
from linewright.sources import with_fields as split_lines
from linewright.sources import write_lines

SEP = ","

# Field positions (0-based) in a hotel export line.
HOTEL_CODE = 0
NAME = 1
PROVINCE = 3
CITY = 4
STAR = 7
ROOMS = 9
PRICE = 10
GRADE = 11
REVIEWS = 12
BOOKINGS = 14
REJECTED = 23

# Field 11 of a header line.
HEADER_LABEL = "grade"
# The five star grades, one star to five stars; other labels are not ratings.
STAR_GRADES = ("一星", "二星", "三星", "四星", "五星")
# Cities the city report calls out, in report order: Beijing, Shanghai, Guangzhou.
SPOTLIGHT_CITIES = ("北京市", "上海市", "广州市")
# A line with more empty fields than this is too sparse to keep.
MAX_EMPTY = 3
# Valid grades are below this bound.
GRADE_BOUND = 5.0
# The province index divides a total by this constant.
INDEX_SCALE = 1000.0
# Starting values of the city extremes report: (maximum starts at, minimum starts at).
EXTREME_SEEDS = {
    "avg_grade": (0.0, 5.0),
    "total_bookings": (0, 1000000),
    "total_reviews": (0, 1000000),
}


# ---------------------------------------------------------------------------
# Parsing


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields``: the comma-split line with trailing empty fields dropped."""
    return split_lines(lines, SEP, line)


def is_header(fields: Column | str = "fields") -> Column:
    return is_label(field(fields, GRADE), HEADER_LABEL)


def is_record(line: Column | str = "line", fields: Column | str = "fields") -> Column:
    """Neither a blank line nor a header line."""
    return ~is_blank(line) & ~is_header(fields)


def records(hotel_lines: DataFrame) -> DataFrame:
    """Record lines with their ``fields``; repeats stay."""
    return with_fields(hotel_lines).filter(is_record())


def is_grade_text(c: Column) -> Column:
    """A grade field: an integer, a decimal fraction, or exactly NaN."""
    return parse_grade(c).isNotNull()


def hotel_records(hotel_lines: DataFrame) -> DataFrame:
    """Typed table of record lines, one row per record; missing numbers are NULL."""
    f = F.col("fields")
    return records(hotel_lines).select(
        "line_id",
        "file",
        "line_no",
        empty_to_null(field(f, HOTEL_CODE)).alias("hotel_code"),
        empty_to_null(field(f, PROVINCE)).alias("province"),
        empty_to_null(field(f, CITY)).alias("city"),
        empty_to_null(field(f, STAR)).alias("star"),
        parse_integer(field(f, ROOMS), "int").alias("rooms"),
        parse_grade(field(f, GRADE)).alias("grade"),
        parse_integer(field(f, REVIEWS), "int").alias("reviews"),
        parse_integer(field(f, BOOKINGS), "int").alias("bookings"),
        parse_integer(field(f, REJECTED), "int").alias("rejected"),
        F.size(f).cast("int").alias("n_fields"),
    )


def parse_reject_rule(fields: Column | str = "fields") -> Column:
    """True when a number field holds text that is not a number (e.g. 约120, n/a, 暂无)."""
    bad = F.lit(False)
    for pos in (ROOMS, REVIEWS, BOOKINGS, REJECTED):
        text = field_text(fields, pos)
        bad = bad | ((F.length(text) > 0) & ~is_integer_text(text))
    grade = field_text(fields, GRADE)
    return bad | ((F.length(grade) > 0) & ~is_grade_text(grade))


def hotel_parse_rejects(hotel_lines: DataFrame) -> DataFrame:
    """Records whose number fields hold non-numeric text, set aside for inspection."""
    return records(hotel_lines).filter(parse_reject_rule()).select("line_id", "file", "line_no", "line")


def hotel_fill_missing(hotel_lines: DataFrame) -> DataFrame:
    """Typed records with a missing grade, reviews, bookings or rejected count set to 0."""
    typed = hotel_records(hotel_lines).select("line_id", "city", "grade", "reviews", "bookings", "rejected")
    return fill_missing(typed, {"grade": 0.0, "reviews": 0, "bookings": 0, "rejected": 0})


# ---------------------------------------------------------------------------
# Line cleaning: each rule keeps or drops whole lines, written back unchanged.


def sparse_ok(fields: Column | str = "fields") -> Column:
    """At most three empty fields; trailing empties were dropped by the split."""
    return sparse_keep(fields, MAX_EMPTY)


def required_ok(fields: Column | str = "fields") -> Column:
    """Star, grade and reviews all present (non-zero length; spaces count)."""
    return present_keep([field(fields, STAR), field(fields, GRADE), field(fields, REVIEWS)])


def star_ok(fields: Column | str = "fields") -> Column:
    return allowed(field(fields, STAR), STAR_GRADES)


def grade_ok(fields: Column | str = "fields", inclusive: bool = False) -> Column:
    return below(parse_grade(field(fields, GRADE)), GRADE_BOUND, inclusive)


def grade_bad(fields: Column | str = "fields") -> Column:
    return above(parse_grade(field(fields, GRADE)), GRADE_BOUND)


def hotel_drop_sparse(hotel_lines: DataFrame) -> DataFrame:
    """Lines with at most three empty fields; headers, blanks and repeats stay."""
    return drop_sparse_rows(with_fields(hotel_lines), "fields", MAX_EMPTY).select("line_id", "line")


def hotel_sparse_audit(hotel_lines: DataFrame) -> DataFrame:
    """rows_in, rows_kept, rows_removed of the sparse-line rule."""
    return removal_audit(with_fields(hotel_lines), sparse_ok())


def hotel_require_fields(hotel_lines: DataFrame) -> DataFrame:
    """Lines whose star, grade and reviews fields are all present."""
    f = F.col("fields")
    required = [field(f, STAR), field(f, GRADE), field(f, REVIEWS)]
    return require_fields(with_fields(hotel_lines), required).select("line_id", "line")


def hotel_required_audit(hotel_lines: DataFrame) -> DataFrame:
    """rows_in, rows_kept, rows_removed of the required-fields rule."""
    return removal_audit(with_fields(hotel_lines), required_ok())


def hotel_drop_headers(hotel_lines: DataFrame) -> DataFrame:
    """Every line that is not a header, wherever headers occur in a file."""
    return drop_header_rows(with_fields(hotel_lines), field("fields", GRADE), HEADER_LABEL).select("line_id", "line")


def hotel_keep_rated_stars(hotel_lines: DataFrame) -> DataFrame:
    """Lines whose star field is exactly one of the five star grades."""
    star = field("fields", STAR)
    return keep_allowed(with_fields(hotel_lines), star, STAR_GRADES).select("line_id", "line", star.alias("star"))


def hotel_dedupe_lines(hotel_lines: DataFrame) -> DataFrame:
    """One row per distinct line text with its copy count and smallest line_id."""
    return dedupe_rows(hotel_lines, ["line"], first_id="line_id")


def line_rules(hotel_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every cleaning rule's verdict once per distinct line, with its copy count.

    Lines are told apart by their SHA-256, so no line text is shuffled.  Lines that
    differ in a column of ``by`` are counted apart.
    """
    verdicts = with_fields(hotel_lines).select(
        *by,
        F.unhex(F.sha2(F.col("line"), 256)).alias("digest"),
        sparse_ok().alias("sparse_ok"),
        required_ok().alias("required_ok"),
        is_header().alias("header"),
        star_ok().alias("star_ok"),
        grade_ok().alias("grade_ok"),
        grade_bad().alias("grade_bad"),
    )
    return dedupe_rows(verdicts, verdicts.columns)


def hotel_validate(hotel_lines: DataFrame, inclusive: bool = False) -> DataFrame:
    """Distinct non-header lines with a five-grade star and a grade below 5.

    A grade of exactly 5 is dropped without being counted as bad unless
    ``inclusive``; NaN and missing grades are never kept; there is no lower bound.
    """
    kept = with_fields(hotel_lines).filter(~is_header() & star_ok() & grade_ok(inclusive=inclusive))
    return kept.select("line").distinct()


def hotel_validate_inclusive(hotel_lines: DataFrame) -> DataFrame:
    """Validation that also keeps a grade of exactly 5."""
    return hotel_validate(hotel_lines, inclusive=True)


def validation_counts(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """bad_grade, bad_star and duplicates from the verdicts of :func:`line_rules`."""
    flags = {"bad_grade": F.col("grade_bad"), "bad_star": ~F.col("star_ok")}
    return validation_audit(rules.filter(~F.col("header")), flags, by=by)


def hotel_validation_audit(hotel_lines: DataFrame) -> DataFrame:
    """bad_grade, bad_star and duplicates among non-header lines, as validation reports them.

    Bad counts are over distinct lines and a line can count in both;
    duplicates are non-header rows minus distinct non-header lines.
    """
    return validation_counts(line_rules(hotel_lines))


def clean_ok() -> Column:
    """Whether a split line passes every cleaning rule."""
    return sparse_ok() & required_ok() & ~is_header() & star_ok() & grade_ok()


def clean_lines(hotel_lines: DataFrame) -> DataFrame:
    """The clean-chain result: distinct lines that pass sparse, required and validation rules.

    The rules run in sequence (sparse rows, required fields, headers, distinct
    lines, star and grade); each depends only on the line text, so all are
    applied before deduplication and only surviving lines are shuffled.
    """
    return with_fields(hotel_lines).filter(clean_ok()).select("line").distinct()


def hotel_clean_chain(hotel_lines: DataFrame) -> DataFrame:
    """Distinct clean lines after the whole cleaning sequence."""
    return clean_lines(hotel_lines)


def clean_chain_counts(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The cleaning sequence's audit row from the verdicts of :func:`line_rules`."""
    considered = F.col("sparse_ok") & F.col("required_ok") & ~F.col("header")
    copies = F.col("copies")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rules.groupBy(*by).agg(
        total(copies).alias("rows_in"),
        total(F.when(~F.col("sparse_ok"), copies)).alias("removed_sparse"),
        total(F.when(F.col("sparse_ok") & ~F.col("required_ok"), copies)).alias("removed_required"),
        total(F.when(considered, copies - 1)).alias("duplicates"),
        F.count_if(considered & F.col("grade_bad")).cast("bigint").alias("bad_grade"),
        F.count_if(considered & ~F.col("star_ok")).cast("bigint").alias("bad_star"),
        F.count_if(considered & F.col("star_ok") & F.col("grade_ok")).cast("bigint").alias("rows_out"),
    )


def hotel_clean_chain_audit(hotel_lines: DataFrame) -> DataFrame:
    """What each stage of the cleaning sequence removed or flagged, in one row."""
    return clean_chain_counts(line_rules(hotel_lines))


def hotel_star_labels(hotel_lines: DataFrame) -> DataFrame:
    """Per star label of the records (exact text, '' when empty): lines, distinct lines, rated.

    ``rated`` tells whether the label is one of the five star grades that
    validation keeps, so label variants ('五星 ', '三星级', '4星') show up
    next to the grades they were probably meant to be.
    """
    labels = records(hotel_lines).select(field_text("fields", STAR).alias("star"), "line")
    per_line = labels.groupBy("star", "line").agg(F.count(F.lit(1)).alias("copies"))
    per_star = per_line.groupBy("star").agg(
        F.sum("copies").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("distinct_lines")
    )
    return per_star.withColumn("rated", allowed("star", STAR_GRADES))


# City names are compared after trimming spaces and dropping this suffix (市, "city").
CITY_SUFFIX = "市"


def hotel_city_variants(hotel_lines: DataFrame) -> DataFrame:
    """Per city key (name trimmed, 市 suffix dropped): distinct spellings, record lines, commonest spelling.

    City statistics group by the exact text, so '北京市', '北京' and '北京市 '
    are three cities there; this report shows where that happens.  Empty
    city fields are left out.
    """
    spelled = records(hotel_lines).select(field_text("fields", CITY).alias("city")).filter(F.length("city") > 0)
    key = F.regexp_replace(F.trim(F.col("city")), CITY_SUFFIX + r"\z", "")
    per_spelling = summarize(spelled.withColumn("city_key", key), ["city_key", "city"], {"lines": F.count(F.lit(1))})
    return summarize(
        per_spelling,
        ["city_key"],
        {
            "spellings": F.count(F.lit(1)).cast("bigint"),
            "lines": F.sum("lines").cast("bigint"),
            "main_spelling": F.max_by("city", F.struct(F.col("lines"), F.col("city"))),
        },
    )


# Columns of a typed record that should be filled in.
LISTING_COLUMNS = ("hotel_code", "province", "city", "star", "rooms", "grade", "reviews", "bookings", "rejected")


def hotel_drop_sparse_records(hotel_lines: DataFrame) -> DataFrame:
    """Typed records that miss at most three of the listing columns, with how many they miss."""
    typed = hotel_records(hotel_lines).select("line_id", *LISTING_COLUMNS)
    return drop_sparse_records(typed, LISTING_COLUMNS, MAX_EMPTY)


def hotel_sparse_records_audit(hotel_lines: DataFrame) -> DataFrame:
    """rows_in, rows_kept, rows_removed of the rule for typed records."""
    return removal_audit(hotel_records(hotel_lines), missing_values(LISTING_COLUMNS) <= MAX_EMPTY)


def hotel_current_listings(hotel_lines: DataFrame) -> DataFrame:
    """Per hotel code: its latest line, when it was first and last exported, and its exports and versions.

    Copies of a line are combined first, so only distinct lines meet per hotel.
    """
    coded = records(hotel_lines).select(field_text("fields", HOTEL_CODE).alias("hotel_code"), "line_id", "line", "received_at")
    newest = F.struct("received_at", "line_id")
    versions = coded.filter(F.length("hotel_code") > 0).groupBy("hotel_code", "line").agg(
        F.max(newest).alias("newest"), F.min("received_at").alias("first_seen"), F.count(F.lit(1)).alias("copies")
    )
    listings = versions.groupBy("hotel_code").agg(
        F.max("newest").alias("newest"),
        F.max_by("line", "newest").alias("line"),
        F.min("first_seen").alias("first_seen"),
        F.sum("copies").cast("bigint").alias("exported"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )
    last = F.col("newest.received_at").alias("last_seen")
    return listings.select("hotel_code", "newest.line_id", "line", "first_seen", last, "exported", "versions")


def hotel_price_report(hotel_lines: DataFrame) -> DataFrame:
    """Hotels and price quartiles of the current listings, at four levels.

    Level 0 is the whole market, 1 a province, 2 a city, 3 a star label in a city; columns
    that a level does not group by are NULL.  A quartile is the smallest price that at
    least that share of the priced hotels do not exceed.  Hotels are counted once per price
    before the levels are formed, so what is sorted grows with the distinct prices only.
    """
    f = F.col("fields")
    listed = with_fields(hotel_current_listings(hotel_lines).select("line")).select(
        field_text(f, PROVINCE).alias("province"),
        field_text(f, CITY).alias("city"),
        field_text(f, STAR).alias("star"),
        parse_integer(field(f, PRICE)).alias("price"),
    )
    keys = ["province", "city", "star"]
    counts = listed.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("n"))
    levels = counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(keys)))))
    levels = levels.select("level", *(F.when(F.col("level") > i, F.col(key)).alias(key) for i, key in enumerate(keys)), "price", "n")
    group = ["level", *keys]
    priced = F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)
    same = Window.partitionBy(*group)
    prices = (
        levels.groupBy(*group, "price").agg(F.sum("n").alias("n"))
        .withColumn("priced", F.sum(priced).over(same))
        .withColumn("up_to", F.sum(priced).over(same.orderBy("price")))
    )
    quartile = lambda k: F.min(F.when(4 * F.col("up_to") >= k * F.col("priced"), F.col("price")))
    return prices.groupBy(*group).agg(
        F.sum("n").alias("hotels"),
        F.max("priced").alias("priced"),
        quartile(1).alias("price_q1"),
        quartile(2).alias("price_median"),
        quartile(3).alias("price_q3"),
    )


def city_top_hotels(hotel_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated clean lines of every city, ties by reviews and then by line.

    Each task keeps only its own best ``k`` lines of a city before the shuffle.
    """
    f = F.col("fields")
    rated = with_fields(clean_lines(hotel_lines)).select(
        field_text(f, CITY).alias("city"),
        "line",
        empty_to_null(field(f, HOTEL_CODE)).alias("hotel_code"),
        empty_to_null(field(f, NAME)).alias("name"),
        parse_grade(field(f, GRADE)).alias("grade"),
        parse_integer(field(f, REVIEWS)).alias("reviews"),
    )
    best = Window.partitionBy("city").orderBy(F.desc("grade"), F.desc_nulls_last("reviews"), "line")
    ranked = rated.filter(F.length("city") > 0).withColumn("pos", F.row_number().over(best)).filter(F.col("pos") <= k)
    return ranked.select("city", "pos", "hotel_code", "name", "grade", "reviews")


# ---------------------------------------------------------------------------
# City statistics


def _place_values(lines_with_fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per line: province, city, rooms, bookings, reviews, exact grade, NaN flag; missing values but rooms are 0."""
    f = F.col("fields")
    grade_text = field(f, GRADE)
    return lines_with_fields.select(
        *by,
        field_text(f, PROVINCE).alias("province"),
        field_text(f, CITY).alias("city"),
        parse_integer(field(f, ROOMS)).alias("rooms"),
        F.coalesce(parse_integer(field(f, BOOKINGS)), F.lit(0)).alias("bookings"),
        F.coalesce(parse_integer(field(f, REVIEWS)), F.lit(0)).alias("reviews"),
        F.coalesce(grade_decimal(grade_text), F.lit(0).cast("decimal(38,12)")).alias("grade"),
        # Numbers too long for the exact sum are added up apart, as doubles.
        F.when(grade_decimal(grade_text).isNull() & (grade_text != "NaN"), parse_grade(grade_text)).alias("long_grade"),
        F.coalesce(grade_text == "NaN", F.lit(False)).alias("grade_nan"),
    )


def city_values(lines_with_fields: DataFrame) -> DataFrame:
    """Per line with a city: city, bookings, reviews, exact grade, NaN flag; missing values are 0."""
    return _place_values(lines_with_fields).drop("province", "rooms").filter(F.length("city") > 0)


def _city_totals() -> dict[str, Column]:
    return {
        "total_bookings": F.try_sum("bookings"),
        "grade_sum": F.sum("grade"),
        "long_grade_sum": F.coalesce(F.sum("long_grade"), F.lit(0.0)),
        "grade_rows": F.count(F.lit(1)).cast("bigint"),
        "any_nan": F.max("grade_nan"),
        "total_reviews": F.try_sum("reviews"),
    }


def city_sums(values: DataFrame) -> DataFrame:
    """Per city: the additive totals behind the statistics (what an incremental job keeps)."""
    return summarize(values, ["city"], _city_totals())


def place_totals(lines_with_fields: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (province, city): the additive totals that city statistics, capacity and the province index share.

    A run that needs several of them reads the lines once for this small table.
    Counts are summed as decimals, so that sums over places can still be told
    from those that leave 64 bits.
    """
    counts = {f"total_{name}": F.sum(F.col(name).cast("decimal(38,0)")) for name in ("rooms", "bookings", "reviews")}
    return summarize(_place_values(lines_with_fields, by), [*by, "province", "city"], {**_city_totals(), **counts})


def cities_of(places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per city: total_bookings, avg_grade, total_reviews from :func:`place_totals`."""
    sums = {name: F.sum(name) for name in ("grade_sum", "long_grade_sum", "grade_rows")}
    sums |= {name: F.sum(name).try_cast("bigint") for name in ("total_bookings", "total_reviews")}
    totals = summarize(places.filter(F.length("city") > 0), [*by, "city"], {**sums, "any_nan": F.max("any_nan")})
    return city_from_sums(totals, by)


def capacity_of(places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """province, city, hotel_count, total_rooms from :func:`place_totals`."""
    return places.select(*by, "province", "city", F.col("grade_rows").alias("hotel_count"), F.col("total_rooms").try_cast("bigint").alias("total_rooms"))


def provinces_of(places: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """province, hotel_count, reject_index (room total / 1000) from :func:`place_totals`."""
    index = (F.sum("total_rooms").try_cast("bigint") / F.lit(INDEX_SCALE)).cast("double")
    return summarize(places, [*by, "province"], {"hotel_count": F.sum("grade_rows"), "reject_index": index})


def city_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """city, total_bookings, avg_grade, total_reviews from the per-city totals."""
    return sums.select(
        *by,
        "city",
        "total_bookings",
        (
            exact_mean(F.col("grade_sum"), F.col("grade_rows"), F.col("any_nan"))
            + F.col("long_grade_sum") / F.col("grade_rows")
        ).alias("avg_grade"),
        "total_reviews",
    )


def city_measures(lines_with_fields: DataFrame) -> DataFrame:
    """Per city: total_bookings, avg_grade, total_reviews; missing values count as 0.

    The mean includes the zero-filled rows and is NaN when any grade is NaN.
    Grades are summed as exact decimals so the mean does not depend on how
    rows are partitioned.  Rows with an empty city are skipped.
    """
    return city_from_sums(city_sums(city_values(lines_with_fields)))


def number_cities(per_city: DataFrame) -> DataFrame:
    """Number the cities 1..N in ascending byte order of the city name as ``seq``."""
    return number_rows(per_city, ["city"], name="seq").select(
        "seq", "city", "total_bookings", "avg_grade", "total_reviews"
    )


def city_stats(hotel_lines: DataFrame) -> DataFrame:
    """seq, city, total_bookings, avg_grade, total_reviews over all record lines."""
    return number_cities(city_measures(records(hotel_lines)))


def city_line() -> Column:
    """``seq,city,<TAB>total_bookings,avg_grade,total_reviews``."""
    return F.concat(
        join_text(",", F.col("seq"), F.col("city")),
        F.lit(",\t"),
        join_text(",", F.col("total_bookings"), double_text("avg_grade"), F.col("total_reviews")),
    )


def city_stats_lines(stats: DataFrame) -> DataFrame:
    """pos, text: city statistics as lines."""
    return stats.select(F.col("seq").alias("pos"), city_line().alias("text"))


def city_stats_text(hotel_lines: DataFrame) -> DataFrame:
    """pos, text: the city statistics as the city job writes them."""
    return city_stats_lines(city_stats(hotel_lines))


def spotlight_cities(per_city: DataFrame) -> DataFrame:
    """The spotlight rows of per-city statistics."""
    return spotlight(per_city, "city", SPOTLIGHT_CITIES).select(
        "pos", "city", "total_bookings", "avg_grade", "total_reviews"
    )


def city_spotlight(hotel_lines: DataFrame) -> DataFrame:
    """Statistics of Beijing, Shanghai and Guangzhou, in that order; an absent city gives no row."""
    return spotlight_cities(city_measures(records(hotel_lines)))


def _extreme_columns(ext: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ext.select(
        *by,
        "max_avg_grade",
        "min_avg_grade",
        F.col("max_total_bookings").cast("bigint").alias("max_bookings"),
        F.col("min_total_bookings").cast("bigint").alias("min_bookings"),
        F.col("max_total_reviews").cast("bigint").alias("max_reviews"),
        F.col("min_total_reviews").cast("bigint").alias("min_reviews"),
    )


def seeded_extremes(per_city: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Largest and smallest of per-city statistics, clamped by the report's starting values."""
    return _extreme_columns(extremes(per_city, ["avg_grade", "total_bookings", "total_reviews"], EXTREME_SEEDS, by), by)


def city_extremes(hotel_lines: DataFrame) -> DataFrame:
    """Largest and smallest per-city measures, clamped by the report's starting values."""
    return seeded_extremes(city_measures(records(hotel_lines)))


def city_true_extremes(hotel_lines: DataFrame) -> DataFrame:
    """True largest and smallest per-city measures; NULL when there is no city."""
    per_city = city_measures(records(hotel_lines))
    return _extreme_columns(extremes(per_city, ["avg_grade", "total_bookings", "total_reviews"]))


def clean_city_stats(hotel_lines: DataFrame) -> DataFrame:
    """City statistics over the distinct clean lines, each counted once."""
    return number_cities(city_measures(with_fields(clean_lines(hotel_lines))))


# ---------------------------------------------------------------------------
# Capacity by province and city


def capacity(lines_with_fields: DataFrame) -> DataFrame:
    """Per (province, city), empty kept as '': hotel_count (lines) and total_rooms."""
    f = F.col("fields")
    values = lines_with_fields.select(
        field_text(f, PROVINCE).alias("province"),
        field_text(f, CITY).alias("city"),
        parse_integer(field(f, ROOMS)).alias("rooms"),
    )
    return summarize(
        values,
        ["province", "city"],
        {"hotel_count": F.count(F.lit(1)).cast("bigint"), "total_rooms": F.try_sum("rooms")},
    )


def city_capacity(hotel_lines: DataFrame) -> DataFrame:
    """province, city, hotel_count, total_rooms over all record lines."""
    return capacity(records(hotel_lines))


def capacity_text() -> Column:
    """``province city,hotel_count,total_rooms``; a NULL total is empty text."""
    return F.concat(
        F.col("province"), F.lit(" "), join_text(",", F.col("city"), F.col("hotel_count"), F.col("total_rooms"))
    )


def city_capacity_text(hotel_lines: DataFrame) -> DataFrame:
    """province, city, text: the capacity lines the capacity job writes."""
    return city_capacity(hotel_lines).select("province", "city", capacity_text().alias("text"))


def rank_capacity(cap: DataFrame) -> DataFrame:
    """Every (province, city) numbered by total_rooms descending, NULLs last, then by key."""
    return rank_descending(cap, "total_rooms", ["province", "city"]).select(
        "pos", "province", "city", "hotel_count", "total_rooms"
    )


def city_capacity_ranking(hotel_lines: DataFrame) -> DataFrame:
    return rank_capacity(city_capacity(hotel_lines))


def city_capacity_top10(hotel_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most rooms, pos 1..k."""
    order = [F.col("total_rooms").desc_nulls_last(), F.col("province"), F.col("city")]
    return top_k(city_capacity(hotel_lines), order, k)


def clean_capacity_ranking(hotel_lines: DataFrame) -> DataFrame:
    """Capacity ranking over the distinct clean lines."""
    return rank_capacity(capacity(with_fields(clean_lines(hotel_lines))))


# ---------------------------------------------------------------------------
# Province index


def province_totals(hotel_lines: DataFrame, position: int = ROOMS, missing_as_zero: bool = False) -> DataFrame:
    """Per province (empty kept as ''): hotel_count and sum(field ``position``) / 1000.

    By default the index sums the room field, NULL when no record has a room
    number; ``position=REJECTED`` with ``missing_as_zero`` gives the rejected
    orders index.
    """
    f = F.col("fields")
    measure = parse_integer(field(f, position))
    if missing_as_zero:
        measure = F.coalesce(measure, F.lit(0))
    values = records(hotel_lines).select(field_text(f, PROVINCE).alias("province"), measure.alias("measure"))
    return summarize(
        values,
        ["province"],
        {
            "hotel_count": F.count(F.lit(1)).cast("bigint"),
            "index": (F.try_sum("measure") / F.lit(INDEX_SCALE)).cast("double"),
        },
    )


def province_reject_index(hotel_lines: DataFrame) -> DataFrame:
    """province, hotel_count, reject_index (room total / 1000)."""
    return province_totals(hotel_lines).withColumnRenamed("index", "reject_index")


def province_line() -> Column:
    """``province,hotel_count,reject_index`` with JVM double text."""
    return join_text(",", F.col("province"), F.col("hotel_count"), double_text("reject_index"))


def province_reject_text(hotel_lines: DataFrame) -> DataFrame:
    """province, text: the province lines the province job writes."""
    return province_reject_index(hotel_lines).select("province", province_line().alias("text"))


def rank_provinces(provinces: DataFrame) -> DataFrame:
    """Province rows numbered by hotel_count descending, then province."""
    return rank_descending(provinces, "hotel_count", ["province"]).select("pos", "province", "hotel_count", "reject_index")


def province_ranking(hotel_lines: DataFrame) -> DataFrame:
    """Provinces numbered by hotel_count descending, then province."""
    return rank_provinces(province_reject_index(hotel_lines))


def province_ranking_by_index(hotel_lines: DataFrame) -> DataFrame:
    """Provinces numbered by reject_index descending (NULLs last), then province."""
    return rank_descending(province_reject_index(hotel_lines), "reject_index", ["province"]).select(
        "pos", "province", "hotel_count", "reject_index"
    )


def province_top10(hotel_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces with the most record lines, pos 1..k."""
    order = [F.col("hotel_count").desc(), F.col("province")]
    return top_k(province_reject_index(hotel_lines), order, k)


def province_rejected_index(hotel_lines: DataFrame) -> DataFrame:
    """province, hotel_count, rejected_index (rejected orders / 1000, missing as 0)."""
    return province_totals(hotel_lines, REJECTED, missing_as_zero=True).withColumnRenamed(
        "index", "rejected_index"
    )


# ---------------------------------------------------------------------------
# Rankings of lines that an earlier run wrote


def rank_capacity_lines(lines: DataFrame) -> DataFrame:
    """pos, line: written capacity lines by their room total, largest first, then by line.

    Every line stays as it is; one without a room total comes last.
    """
    return _rank_lines(lines, parse_integer(field(F.col("fields"), 2)))


def rank_province_lines(lines: DataFrame) -> DataFrame:
    """pos, line: written province lines by their hotel count, largest first, then by line."""
    return _rank_lines(lines, parse_grade(field(F.col("fields"), 1)))


def _rank_lines(lines: DataFrame, measure: Column) -> DataFrame:
    measured = with_fields(lines).select("line", measure.alias("measure"))
    return rank_descending(measured, "measure", ["line"]).select("pos", "line")


def write_ranked_lines(ranked: DataFrame, path: str) -> None:
    """Write ranked lines unchanged, in ``pos`` order; fails if ``path`` exists."""
    write_lines(ranked, path, text="line", order_by=["pos"])


# ---------------------------------------------------------------------------
# Text outputs


def write_sorted_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` values unchanged, sorted by line bytes; fails if ``path`` exists.

    Repeated lines are also ordered by line_id when present, so a line repeated
    across a large share of the input is spread over several sorted files.
    """
    order = ["line", "line_id"] if "line_id" in lines.columns else ["line"]
    write_lines(lines, path, text="line", order_by=order)


def write_city_stats(stats: DataFrame, path: str) -> None:
    """Write the city statistics lines in seq order."""
    write_lines(city_stats_lines(stats), path, order_by=["pos"])


def write_capacity(ranked_or_plain: DataFrame, path: str) -> None:
    """Write capacity lines; in ``pos`` order when the rows are ranked, else by key."""
    order = ["pos"] if "pos" in ranked_or_plain.columns else ["province", "city"]
    write_lines(ranked_or_plain.withColumn("text", capacity_text()), path, order_by=order)


def write_province_lines(rows: DataFrame, path: str) -> None:
    """Write ``province,hotel_count,reject_index`` lines; in ``pos`` order when ranked."""
    order = ["pos"] if "pos" in rows.columns else ["province"]
    write_lines(rows.withColumn("text", province_line()), path, order_by=order)

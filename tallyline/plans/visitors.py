"""What visitors of the web log search, order, view and come back for.

All reports read the kept lines of the log.  Fields count exactly as written,
late lines count at the time of the view, and copies of a landed line change
nothing.  One visitor, cookie or session may hold a large part of the log, so
no report puts all rows of one of them into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.fields import utc_day
from tallyline.operators.graphs import connected_components
from tallyline.operators.ordering import top_rows_per_group, with_last_before
from tallyline.plans import weblog
from tallyline.sources.landed import read_landed
from tallyline.sources.workspace import checkpoint_root

#: Fields that these reports read besides those of the typed log.
VISIT_FIELDS = {"keyword": 3, "session_id": 10, "cookie": 15, "order_code": 16, "user_id": 18, "product_id": 21}

#: Products in a session above which its pairs are not written out one by one.
LONG_SESSION = 1_000


def parse_visits(lines: DataFrame) -> DataFrame:
    """The kept lines of the web log with the ``VISIT_FIELDS``."""
    return weblog.kept(weblog.parse_pv_log(lines, VISIT_FIELDS))


def order_attribution(visits: DataFrame) -> DataFrame:
    """``visitor_id, order_code, ordered_at, keyword, searched_at``: the last search before each order.

    An order counts from its earliest line.  A search is a line with a keyword
    and a time; of searches at the same time, the one landed last counts.
    """
    checkpoint_root(visits.sparkSession)
    columns = ["visitor_id", "track_time", "file_name", "line_no", "keyword", "order_code"]
    acts = visits.where("keyword != '' or order_code != ''").select(*columns).checkpoint()
    searches = acts.where("keyword != '' and track_time is not null").select(
        "visitor_id",
        F.col("track_time").alias("at"),
        F.lit(None).cast("string").alias("order_code"),
        "file_name",
        "line_no",
        F.struct("keyword", F.col("track_time").alias("searched_at")).alias("search"),
    )
    orders = acts.where("order_code != ''").groupBy("visitor_id", "order_code").agg(F.min("track_time").alias("at"))
    # At equal times searches sort before orders, since they have no order code.
    timeline = searches.unionByName(orders, allowMissingColumns=True)
    led = with_last_before(timeline, ["visitor_id"], ["at", "order_code", "file_name", "line_no"], "search")
    return led.where("order_code is not null").select(
        "visitor_id", "order_code", F.col("at").alias("ordered_at"), "search.keyword", "search.searched_at"
    )


def visitor_identities(visits: DataFrame) -> DataFrame:
    """``visitor_id, person_id``: visitor ids joined by shared cookies or user ids, through any number of others.

    ``person_id`` is the smallest visitor id of the person.  Empty ids link nothing.
    """
    checkpoint_root(visits.sparkSession)
    marks = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("mark")) for kind in ("cookie", "user_id")])
    marked = visits.where("visitor_id != ''").select("visitor_id", F.inline(marks)).distinct().checkpoint()
    shown = marked.where("mark != ''")
    # A mark links its visitors through the smallest of them, so links grow with rows, not with pairs.
    smallest = shown.groupBy("kind", "mark").agg(F.min("visitor_id").alias("b"))
    links = shown.join(smallest, ["kind", "mark"]).select(F.col("visitor_id").alias("a"), "b")
    people = connected_components(links).select(F.col("node").alias("visitor_id"), "root")
    visitors = marked.select("visitor_id").distinct()
    return visitors.join(people, "visitor_id", "left").select("visitor_id", F.coalesce("root", "visitor_id").alias("person_id"))


def products_viewed_together(visits: DataFrame, k: int = 10, long_session: int = LONG_SESSION) -> DataFrame:
    """``product_id, rank, other_product_id, sessions``: the ``k`` products that share most sessions with each product.

    Ties go to the smaller product id.  Sessions of up to ``long_session``
    products are counted pair by pair.  The pairs of longer ones, such as a
    crawler's, would grow with the square of their length.  Among products that
    occur in the same long sessions, a product prefers the smallest ids, so only
    the first ``k + 1`` of them can matter to it, next to those that it also
    meets in short sessions.  The result is the same.
    """
    checkpoint_root(visits.sparkSession)
    session = ["visitor_id", "session_id"]
    views = visits.where("product_id != ''").select(*session, "product_id").distinct()
    sizes = views.groupBy(*session).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    items = views.join(sizes, session).checkpoint()
    short = items.where(F.col("size") <= long_session)
    others = short.select(*session, F.col("product_id").alias("other_product_id"))
    pairs = (
        short.join(others, session)
        .where("product_id != other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    long = items.where(F.col("size") > long_session)
    if not long.isEmpty():
        pairs = _with_long_sessions(pairs, long.select(F.struct(*session).alias("session"), "product_id"), k)
    ranked = top_rows_per_group(pairs, ["product_id"], [F.col("sessions").desc(), "other_product_id"], k)
    return ranked.select("product_id", "rank", "other_product_id", "sessions")


def _with_long_sessions(pairs: DataFrame, long: DataFrame, k: int) -> DataFrame:
    """``pairs`` and those from long sessions that can be among a product's first ``k``, with all shared sessions."""
    where = long.groupBy("product_id").agg(F.array_sort(F.collect_set("session")).alias("within"))
    first = top_rows_per_group(where, ["within"], ["product_id"], k + 1)
    met = first.select(F.col("product_id").alias("other_product_id"), F.explode("within").alias("session"))
    candidates = long.join(met, "session").where("product_id != other_product_id")
    both = pairs.unionByName(candidates.select("product_id", "other_product_id", F.lit(0).cast("bigint").alias("sessions")))
    both = both.groupBy("product_id", "other_product_id").agg(F.sum("sessions").alias("sessions"))
    other = where.select(F.col("product_id").alias("other_product_id"), F.col("within").alias("other_within"))
    counted = both.join(where, "product_id", "left").join(other, "other_product_id", "left")
    in_both = F.array_intersect("within", "other_within")
    shared = F.when(in_both.isNotNull(), F.size(in_both)).otherwise(0)
    return counted.select("product_id", "other_product_id", (F.col("sessions") + shared).alias("sessions"))


def visitor_retention(visits: DataFrame) -> DataFrame:
    """``first_day, days_later, visitors, share``: how many of each day's new visitors were back on a later day.

    Days are UTC days of the view.  Lines without a time don't count.
    """
    days = visits.where("track_time is not null").groupBy("visitor_id").agg(F.collect_set(utc_day("track_time")).alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # All visitors of a first day are there on day 0; a first day has one row per later day.
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


# ---- jobs over a folder of landed tables -----------------------------------


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_visits(read_landed(spark, tables_dir, "pv_log"))


def order_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the search that last led its visitor to it."""
    return order_attribution(_visits(spark, tables_dir))


def visitor_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which visitor ids are the same person."""
    return visitor_identities(_visits(spark, tables_dir))


def products_viewed_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often viewed in the same sessions as each product."""
    return products_viewed_together(_visits(spark, tables_dir))


def visitor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New visitors per day and how many of them came back later."""
    return visitor_retention(_visits(spark, tables_dir))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------

VISITS_SQL = f"""
SELECT file_name, line_no, visitor_id, track_time, f[4] AS keyword, f[11] AS session_id,
       f[17] AS order_code, f[22] AS product_id
FROM (SELECT *, string_split(line, chr(9)) AS f FROM ({weblog.PV_CHECKED_SQL}) AS c WHERE reason IS NULL) AS k
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH v AS MATERIALIZED ({VISITS_SQL}),
     o AS (SELECT visitor_id, order_code, min(track_time) AS ordered_at FROM v WHERE order_code <> '' GROUP BY ALL),
     s AS (SELECT visitor_id, track_time, file_name, line_no, keyword FROM v WHERE keyword <> '' AND track_time IS NOT NULL)
SELECT o.visitor_id, o.order_code, o.ordered_at, s.keyword, s.track_time AS searched_at
FROM o LEFT JOIN s ON s.visitor_id = o.visitor_id AND s.track_time <= o.ordered_at
QUALIFY row_number() OVER (PARTITION BY o.visitor_id, o.order_code
                           ORDER BY s.track_time DESC NULLS LAST, s.file_name DESC, s.line_no DESC) = 1
"""

PRODUCTS_VIEWED_TOGETHER_SQL = f"""
WITH v AS MATERIALIZED (SELECT DISTINCT visitor_id, session_id, product_id FROM ({VISITS_SQL}) AS t WHERE product_id <> ''),
     p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
           FROM v AS a JOIN v AS b ON a.visitor_id = b.visitor_id AND a.session_id = b.session_id AND a.product_id <> b.product_id
           GROUP BY ALL)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS rank,
       other_product_id, sessions
FROM p QUALIFY rank <= 10
"""

VISITOR_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT visitor_id, CAST(track_time AS DATE) AS day FROM ({VISITS_SQL}) AS t WHERE track_time IS NOT NULL),
     f AS (SELECT min(day) OVER (PARTITION BY visitor_id) AS first_day, day FROM d),
     c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM f GROUP BY ALL)
SELECT *, visitors / max(visitors) OVER (PARTITION BY first_day) AS share FROM c
"""

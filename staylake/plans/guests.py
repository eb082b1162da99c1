"""What guests' reviews tell: which listings compete for the same guests, and what guests notice about an area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.plans.cleaning import TEXT_DEFAULTS, filled_text
from staylake.plans.measures import safe_ratio
from staylake.plans.warehouse import Warehouse, warehouse_query

PLACES = 5
#: Listings of a guest up to which all pairs of them are written; see :func:`shared_guests`.
PAIRED_LISTINGS = 200
TERMS = 10


def shared_guests(stays: DataFrame, places: int = PLACES, paired_listings: int = PAIRED_LISTINGS) -> DataFrame:
    """The ``places`` other listings that most guests of each listing also visited.

    ``stays`` has (listing_id, guest); repeated rows change nothing.  Ties go to the lower id.

    Guests of few listings are counted pair by pair.  The pairs of a frequent guest are never
    written, for their number grows with the square of the guest's listings.  Listings with
    the same frequent guests form a group instead.  Frequent guests rank all other listings
    alike for the whole group, so besides the pairs already written only the best
    ``places`` + 1 of that ranking can be among a member's best: the member itself may be one.
    """
    stays = stays.select("listing_id", "guest").distinct()
    guests = stays.groupBy("listing_id").agg(F.count(F.lit(1)).alias("guests"))
    frequent = stays.groupBy("guest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > paired_listings).select("guest")

    few = stays.join(frequent, "guest", "left_anti").groupBy("guest").agg(F.sort_array(F.collect_list("listing_id")).alias("_ids"))
    halves = few.select("_ids", F.posexplode("_ids").alias("_at", "a")) \
        .select("a", F.explode(F.slice("_ids", F.col("_at") + 2, F.size("_ids"))).alias("b")) \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    pairs = halves.select(F.explode(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))
                          .alias("p")).select("p.*")

    members = stays.join(frequent, "guest").groupBy("listing_id").agg(F.sort_array(F.collect_list("guest")).alias("group"))
    by_id = Window.partitionBy("group").orderBy("listing_id")
    first = members.withColumn("_place", F.row_number().over(by_id)).where(F.col("_place") <= places + 1)
    groups = members.select("group").distinct().select("group", F.explode("group").alias("guest"))
    others = groups.select(F.col("group").alias("other"), "guest")
    related = groups.join(others, "guest").groupBy("group", "other").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("group").orderBy(F.desc("n"), "b")
    leaders = related.join(first.select(F.col("group").alias("other"), F.col("listing_id").alias("b")), "other") \
        .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= places + 1).select("group", "b")
    led = members.join(leaders, "group").where("listing_id <> b").select(F.col("listing_id").alias("a"), "b", F.lit(0).cast("long").alias("n"))

    groups_of = [members.select(F.col("listing_id").alias(side), F.col("group").alias(f"_{side}")) for side in "ab"]
    both = F.coalesce(F.size(F.array_intersect("_a", "_b")), F.lit(0))
    found = pairs.unionByName(led).groupBy("a", "b").agg(F.sum("n").alias("n")) \
        .join(groups_of[0], "a", "left").join(groups_of[1], "b", "left") \
        .select("a", "b", (F.col("n") + F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), both).otherwise(0)).alias("n"))
    order = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places) \
        .join(guests, F.col("a") == F.col("listing_id")).select(
            "listing_id", "place", F.col("b").alias("other_listing_id"), F.col("n").alias("shared_guests"),
            safe_ratio(F.col("n"), F.col("guests")).alias("guest_share"))


@warehouse_query
def shared_guest_listings(wh: Warehouse) -> DataFrame:
    """For each listing, the five others that most of the same guests reviewed."""
    known = wh.raw.listings.select(F.col("id").alias("listing_id"))
    return shared_guests(wh.raw.reviews.select("listing_id", F.col("reviewer_id").alias("guest"))
                         .join(known, "listing_id", "left_semi"))


def telling_terms(texts: DataFrame, by: str, terms: int = TERMS) -> DataFrame:
    """Words that set the texts of each group apart from all others, by the chi-square of group and word.

    ``texts`` has (``by``, text).  A word is a run of letters and combining marks in lower case,
    and counts once per text; texts without words are left out.  Only words that are more
    frequent inside the group than outside are ranked; equal scores share a place.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    worded = texts.select(by, words.alias("_words")).where(F.size("_words") > 0)
    sizes = worded.groupBy(by).agg(F.count(F.lit(1)).alias("_size"))
    total = sizes.agg(F.sum("_size").alias("_total"))
    counts = worded.select(by, F.explode("_words").alias("word")).groupBy(by, "word").agg(F.count(F.lit(1)).alias("review_count"))
    everywhere = counts.groupBy("word").agg(F.sum("review_count").alias("_everywhere"))

    a, size, seen, n = (F.col(c).cast("double") for c in ("review_count", "_size", "_everywhere", "_total"))
    b, c, d = size - a, seen - a, n - size - (seen - a)
    scored = counts.join(everywhere, "word").join(sizes, by).join(F.broadcast(total)).select(
        by, "word", "review_count", safe_ratio(a, size).alias("share"), safe_ratio(c, n - size).alias("share_elsewhere"),
        safe_ratio(n * (a * d - b * c) * (a * d - b * c), size * (n - size) * seen * (n - seen)).alias("score"))
    best = Window.partitionBy(by).orderBy(F.desc("score"))
    return scored.where("share > share_elsewhere").withColumn("place", F.rank().over(best)).where(F.col("place") <= terms)


@warehouse_query
def area_review_terms(wh: Warehouse) -> DataFrame:
    """The words that set each neighbourhood group's guest reviews apart from all others."""
    area = "neighbourhood_group_cleansed"
    areas = wh.raw.listings.select(F.col("id").alias("listing_id"), filled_text(area))
    reviews = wh.raw.reviews.where("comments is not null").distinct()
    return telling_terms(reviews.join(areas, "listing_id").select(area, F.col("comments").alias("text")), area)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

SHARED_GUEST_LISTINGS_SQL = f"""
WITH stays AS (SELECT DISTINCT listing_id, reviewer_id FROM reviews WHERE listing_id IN (SELECT id FROM listings)),
pairs AS (SELECT a.listing_id, b.listing_id AS other_listing_id, count(*) AS shared_guests
          FROM stays a JOIN stays b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY shared_guests DESC, other_listing_id) AS place FROM pairs)
SELECT listing_id, CAST(place AS INTEGER) AS place, other_listing_id, shared_guests,
       shared_guests / (SELECT count(*) FROM stays s WHERE s.listing_id = placed.listing_id) AS guest_share
FROM placed WHERE place <= {PLACES}"""

AREA_REVIEW_TERMS_SQL = f"""
WITH worded AS (
  SELECT coalesce(CASE WHEN l.neighbourhood_group_cleansed NOT IN ('', 'N/A') THEN l.neighbourhood_group_cleansed END,
                  '{TEXT_DEFAULTS['neighbourhood_group_cleansed']}') AS area,
         list_distinct(regexp_extract_all(lower(r.comments), '[\\p{{L}}\\p{{M}}]+')) AS words
  FROM (SELECT DISTINCT * FROM reviews) r JOIN listings l ON l.id = r.listing_id
),
sizes AS (SELECT area, count(*) AS size, sum(count(*)) OVER () AS total FROM worded WHERE len(words) > 0 GROUP BY area),
counts AS (SELECT area, word, count(*) AS a, sum(count(*)) OVER (PARTITION BY word) AS seen
           FROM (SELECT area, unnest(words) AS word FROM worded) GROUP BY area, word),
cells AS (SELECT area, word, CAST(a AS DOUBLE) AS a, CAST(size - a AS DOUBLE) AS b, CAST(seen - a AS DOUBLE) AS c,
                 CAST(total - size - seen + a AS DOUBLE) AS d FROM counts JOIN sizes USING (area)),
scored AS (SELECT area, word, a, a / (a + b) AS share, c / (c + d) AS share_elsewhere,
                  (a + b + c + d) * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d)) AS score
           FROM cells WHERE c + d > 0 AND a / (a + b) > c / (c + d))
SELECT area AS neighbourhood_group_cleansed, word, CAST(a AS BIGINT) AS review_count, share, share_elsewhere, score,
       CAST(rank() OVER (PARTITION BY area ORDER BY score DESC) AS INTEGER) AS place
FROM scored QUALIFY place <= {TERMS}"""

"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word the negative and positive reviews that hold it, and the z-value of the difference of their shares.

    Rows repeated exactly count once, and so does a word within a review. A high z marks a complaint.
    """
    negative = F.col("sentiment") == "negative"
    rows = reviews.where("review_comment_message is not null and sentiment in ('negative', 'positive')").distinct()
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    found = rows.select(negative.alias("bad"), F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("negative_reviews"), F.count_if(~F.col("bad")).alias("positive_reviews"))
    totals = rows.agg(F.count_if(negative).alias("m"), F.count_if(~negative).alias("n"))
    m, n = (totals.select(c).scalar() for c in "mn")
    a, b = F.col("negative_reviews"), F.col("positive_reviews")
    q = (a + b) / (m + n)
    spread = F.sqrt(q * (1 - q) * (F.try_divide(F.lit(1.0), m) + F.try_divide(F.lit(1.0), n)))
    return found.select("word", "negative_reviews", "positive_reviews", F.try_divide(F.try_divide(a, m) - F.try_divide(b, n), spread).alias("z"))

"""Finds parties that are registered more than once.

Two parties are the same when they have one tax id, or when they share an e-mail address or a phone
number *and* their names agree.  Neither a name nor a shared contact detail is enough: many people
have the same name, and a family or an accountant gives one address for several parties.

Names agree when they hold the same words, or when one has a single further word (a second surname).
Case, accents, word order, letters that sound alike, legal forms and particles do not count.
Placeholder tax ids (one digit repeated) say nothing.

Every party files itself under its contact details and name words, and links to the first party filed
in full in the same place.  So no pairs are compared, and a detail that very many share costs one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components

ACCENTED = "áéíóúàèìòùäëïöüñç"
PLAIN = "aeiouaeiouaeiounc"
#: Legal forms and particles, which names are written with or without.
IGNORED_WORDS = "srl sa sas eirl cxa asociados asoc cia compania y e de del la las los el".split()


def name_words(name: Column) -> Column:
    """The telling words of a name, sorted, in a spelling that follows the sound."""
    text = F.translate(F.lower(name), ACCENTED + ".'", PLAIN)
    words = F.filter(F.split(text, "[^a-z0-9]+"), lambda w: (w != "") & ~w.isin(IGNORED_WORDS))
    sound = F.transform(words, lambda w: F.regexp_replace(F.translate(w, "vzh", "bs"), r"(.)\1+", "$1"))
    return F.array_sort(F.array_distinct(F.filter(sound, lambda w: w != "")))


def phone_digits(phone: Column) -> Column:
    """Ten digits of a national number, whatever its format, country code or extension; else NULL."""
    digits = F.regexp_replace(F.regexp_replace(phone, r"(?i)\s*(ext|x).*", ""), "[^0-9]", "")
    return F.regexp_extract(F.nullif(digits, F.lit("")), r"^1?([0-9]{10})\z", 1)


def _places(parties: DataFrame) -> DataFrame:
    """``(api_id, rule, place, whole)``: where parties file themselves; ``whole`` with all that tells them."""
    tax = F.regexp_replace("tax_id", "[^0-9A-Za-z]", "")
    email = F.lower(F.trim("email"))
    shared = F.concat(F.array(F.struct(F.lit("email").alias("rule"), email.alias("detail"))),
                      F.transform("phones", lambda p: F.struct(F.lit("phone").alias("rule"), phone_digits(p).alias("detail"))))
    by_tax = parties.where(~tax.rlike(r"^(.)\1*\z")).select("api_id", F.lit("tax_id").alias("rule"), tax.alias("place"), F.lit(True).alias("whole"))
    words = F.col("words")
    names = F.concat(F.array(F.struct(words.alias("words"), F.lit(True).alias("whole"))), F.when(F.size(words) > 2, F.transform(
        words, lambda w: F.struct(F.array_remove(words, w).alias("words"), F.lit(False).alias("whole")))).otherwise(F.array()))
    by_detail = (parties.select("api_id", name_words(F.col("nombre")).alias("words"), F.explode(F.array_distinct(shared)).alias("d"))
                 .where("d.detail <> '' AND size(words) > 0").select("api_id", "d.*", F.explode(names).alias("n")))
    return by_tax.where("place <> ''").unionByName(
        by_detail.select("api_id", "rule", F.concat_ws(" ", "detail", "n.words").alias("place"), "n.whole"))


def same_party(parties: DataFrame) -> DataFrame:
    """``(api_id, group_id, group_size, matched_on)`` of parties registered more than once.

    ``parties``: ``api_id, nombre, tax_id, email, phones``; any may be NULL."""
    places = _places(parties)
    first = (places.groupBy("rule", "place").agg(F.min(F.when(F.col("whole"), F.col("api_id"))).alias("first"), F.count_distinct("api_id").alias("n"))
             .where("n > 1 AND first IS NOT NULL"))
    links = places.join(first, ["rule", "place"]).select("api_id", "first", "rule")
    groups = connected_components(links.select(F.col("api_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "api_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    why = links.groupBy("api_id").agg(F.array_sort(F.collect_set("rule")).alias("matched_on"))
    return groups.join(sizes, "component").join(why, "api_id").select("api_id", F.col("component").alias("group_id"), "group_size", "matched_on")

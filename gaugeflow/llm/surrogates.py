"""Replace personal data and secrets in texts by surrogates of the same kind.

A surrogate is drawn from a keyed hash, so an entity has the same one everywhere
and nobody without the key can trace it. It keeps the entity's type, format,
letter case and script, and a name its gender. Surrogates that collide are drawn
again until each stands for one entity. All steps are built-in Spark expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload

MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr Signor господин κύριος κ".split()
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mademoiselle Señora Sra Señorita Signora госпожа κυρία κα".split()
OTHER_TITLES = "Dr Prof Professor Mx".split()


def _titles(words: list[str]) -> str:
    """Pattern of titles as listed, with a capital, and in capitals."""
    return "(?:" + "|".join(dict.fromkeys(form for w in words for form in (w, w[0].upper() + w[1:], w.upper()))) + r")\.? "


TITLE = _titles(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
LOCAL = r"[\p{L}\p{N}_%+-]"

#: Pattern of each kind of entity, tried in this order where several start at a place.
PATTERNS = {
    "email": rf"(?<!{LOCAL}){LOCAL}++(?:\.{LOCAL}++)*+@(?:[\p{{L}}\p{{N}}-]++\.)+\p{{L}}{{2,}}",
    "secret": START + r"(?:AKIA[A-Z0-9]{16}|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][A-Za-z0-9_-]{16,}+|[0-9a-fA-F]{32,}+)" + END,
    "ip": START + r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)" + END,
    "iban": START + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?" + END,
    "card": START + r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}" + END,
    "ssn": START + r"\d{3}-\d{2}-\d{4}" + END,
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|" + START + r"\d{3})[ .-]?\d{3}[ .-]\d{4}" + END
             + r"|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}" + END,
    "name": START + TITLE + r"\p{Lu}[\p{L}'’-]+(?: \p{Lu}[\p{L}'’-]+){0,2}",
}
ANY = "|".join(PATTERNS.values())
GENITIVE = "['’][sS]$"
#: Kinds whose surrogate is written into the separators and letter case of the old value.
FILLED = ("secret", "iban", "card", "ssn", "phone")

#: What secrets of a kind begin with, in lower case and without separators.
KEY_PREFIX = "^(?:akia|sk|pk|ghp|gho|xoxb|xoxp)"
#: Surrogates that keep a format get longer only from this attempt on, when their values must be running out.
LONGER_FROM = 6

#: Syllables that names are put together from, by script, and last syllables by gender.
SYLLABLES = {
    "latin": "ba ce do fi ga hu je ka li mo na or pe ra so tu".split(),
    "cyrillic": "ба ве до фи га зу же ка ли мо на ор пе ра со ту".split(),
    "greek": "βα γε δο φι γα θυ ζε κα λι μο να ορ πε ρα σο τυ".split(),
}
ENDINGS = {
    ("latin", "male"): "n r s k l t m d".split(), ("latin", "female"): "na ra sa la ta ma da ia".split(),
    ("latin", ""): "en el is ai ey in or es".split(),
    ("cyrillic", "male"): "н р с к л т м д".split(), ("cyrillic", "female"): "на ра са ла та ма да ия".split(),
    ("cyrillic", ""): "ен ел ис ай ей ин ор ес".split(),
    ("greek", "male"): "νος ρης σας κος λης τος μος δης".split(), ("greek", "female"): "να ρα σα λα τα μα δα ια".split(),
    ("greek", ""): "εν ελ ις αι ευ ιν ορ ες".split(),
}
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"


def _pick(options: list[str], digest: Column, place: Column | int) -> Column:
    """One of the options by three hexadecimal digits of the digest."""
    at = F.lit(place) if isinstance(place, int) else place
    number = F.conv(F.substring(digest, at % 61 + 1, F.lit(3)), 16, 10).cast("int")
    return F.get(F.lit(options), number % len(options))


def _same_shape(value: Column, digest: Column, letters: str = LETTERS) -> Column:
    """Other digits for digits and letters for lower-case letters; the rest stays."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: (
        F.when(c.rlike(r"\d"), _pick(list(DIGITS), digest, i * 3))
        .when(c.rlike(r"\p{L}"), _pick(list(letters), digest, i * 3)).otherwise(c))), "")


def _name(value: Column, digest: Column, gender: Column, attempt: int) -> Column:
    """A made-up name of the gender and script of the old one, longer with each attempt."""
    def named(script: str) -> Column:
        start = [_pick(SYLLABLES[script], digest, 3 * k) for k in range(3 + attempt)]
        ends = {sort: _pick(ENDINGS[script, sort], digest, 9 + 3 * attempt) for sort in ("male", "female", "")}
        return F.concat(*start, F.when(gender == "male", ends["male"]).when(gender == "female", ends["female"])
                        .otherwise(ends[""]))

    return (F.when(value.rlike(r"\p{IsCyrillic}"), named("cyrillic")).when(value.rlike(r"\p{IsGreek}"), named("greek"))
            .otherwise(named("latin")))


def _draw(kind: Column, entity: Column, gender: Column, key: str, attempt: int) -> Column:
    """Surrogate of a canonical entity, one of many that the key and the attempt choose from.

    Later attempts have more values to choose from, so that drawing comes to an end
    however many entities there are.
    """
    digest = F.sha2(F.concat_ws("\0", F.lit(key), F.lit(str(attempt)), kind, gender, entity), 256)
    more = F.substring(digest, 1, attempt)
    extra = F.translate(F.substring(digest, 1, max(0, attempt - LONGER_FROM + 1)), "abcdef", "123456")
    # Addresses from 240.0.0.0 on are reserved and belong to nobody.
    first, width = (240, 15) if attempt < LONGER_FROM else (0, 256)
    octets = [(F.conv(F.substring(digest, 8 * k + 1, 7), 16, 10).cast("long") % (256 if k else width)
               + (0 if k else first)).cast("string") for k in range(4)]
    email = F.concat(_same_shape(F.substring_index(entity, "@", 1), digest), more, F.lit("@"), _same_shape(
        F.regexp_extract(entity, r"@([^.]+)", 1), F.reverse(digest)), F.lit(".example.com"))
    secret = F.concat(F.regexp_extract(entity, KEY_PREFIX, 0), _same_shape(F.regexp_replace(entity, KEY_PREFIX, ""), digest))
    return (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "name", _name(entity, digest, gender, attempt))
            .when(kind == "secret", F.when(entity.rlike("^[0-9a-f]+$"), _same_shape(entity, digest, "abcdef"))
                  .otherwise(secret))
            .otherwise(F.concat(extra, _same_shape(entity, digest))))


def _canonical(kind: Column, value: Column) -> Column:
    """What all ways to write an entity share: lower case, no separators, no country digit or genitive."""
    plain = F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    return (F.when((kind == "phone") & (F.length(plain) == 11), F.regexp_replace(plain, "^1", ""))
            .when(kind.isin(*FILLED), plain)
            .when(kind == "name", F.lower(F.regexp_replace(value, GENITIVE, ""))).otherwise(F.lower(value)))


def _filled(value: Column, surrogate: Column) -> Column:
    """Write a surrogate over the last letters and digits of a value, in their case; what is left comes first."""
    def step(done: Column, old: Column) -> Column:
        new = F.substring(done["rest"], 1, 1)
        cased = F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        use = old.rlike(r"[\p{L}\p{N}]") & (done["rest"] != "")
        return F.struct(F.concat(done["out"], F.when(use, cased).otherwise(old)).alias("out"),
                        F.when(use, F.substring(done["rest"], 2, 1 << 20)).otherwise(done["rest"]).alias("rest"))

    start = F.struct(F.lit("").alias("out"), F.reverse(surrogate).alias("rest"))
    return F.reverse(F.aggregate(F.split(F.reverse(value), ""), start, step,
                                 lambda done: F.concat(done["out"], done["rest"])))


def _written_like(kind: Column, value: Column, surrogate: Column) -> Column:
    shouted = (value == F.upper(value)) & (value != F.lower(value))
    name = F.concat(F.when(shouted & (F.length(value) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate)),
                    F.regexp_extract(value, GENITIVE, 0))
    return (F.when(kind.isin(*FILLED), _filled(value, surrogate)).when(kind == "name", name)
            .when(shouted, F.upper(surrogate)).otherwise(surrogate))


def _without_title(name: Column) -> Column:
    return F.regexp_replace(name, f"^{TITLE}", "")


def _gender(name: Column) -> Column:
    """Gender that the title of a name tells, or no text."""
    return (F.when(name.rlike("^" + _titles(MALE_TITLES)), "male").when(name.rlike("^" + _titles(FEMALE_TITLES)), "female")
            .otherwise(""))


def _titled_names(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)))


def _pattern(text: Column) -> Column:
    """Pattern of all entities of a text: those of :data:`PATTERNS`, and full names that have a title elsewhere in it."""
    full = F.array_distinct(F.filter(F.transform(_titled_names(text), _without_title), lambda name: name.contains(" ")))
    known = F.concat(F.lit(f"{ANY}|{START}(?:"), F.array_join(full, "|"), F.lit(f"){END}"))
    return F.when(F.size(full) > 0, known).otherwise(ANY)


def find_entities(docs: DataFrame) -> DataFrame:
    """Every entity in the texts with its place among them, and its kind, canonical form and gender.

    Each word of a name is an entity of its own, so a person named in full and then by
    the last name stays the same. A name whose title tells no gender takes that of a
    person with the same last name in the text.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _titled_names(text).alias("named"),
                        F.posexplode(F.regexp_extract_all(text, _pattern(text), F.lit(0))).alias("place", "value")).distinct()
    value, kind = F.col("value"), F.col("kind")
    last = F.concat(F.lit(" "), F.substring_index(value, " ", -1))
    relatives = F.filter("named", lambda name: (_gender(name) != "") & name.endswith(last))
    gender = F.when(_gender(value) != "", _gender(value)).otherwise(F.coalesce(_gender(F.get(relatives, F.lit(0))), F.lit("")))
    found = (found.withColumn("kind", F.coalesce(*[F.when(value.rlike(f"^(?:{pattern})$"), name)
                                                  for name, pattern in PATTERNS.items()], F.lit("name")))
             .withColumn("gender", F.when(kind == "name", gender).otherwise(""))
             .withColumn("title", F.when(kind == "name", F.regexp_extract(value, f"^{TITLE}", 0)).otherwise("")))
    words = F.when(kind == "name", F.split(_without_title(value), " ")).otherwise(F.array(value))
    return (found.select("doc_id", "text_key", "place", "kind", "gender", "title", F.posexplode(words).alias("part", "value"))
            .withColumn("entity", _canonical(kind, value)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each entity (kind, entity, gender), no two alike and none a real entity.

    Those that collide draw again until none is left; each round holds only them.
    """
    spark, identity = entities.sparkSession, ["kind", "entity", "gender"]
    waiting = write_and_reload(spark, entities.select(*identity).distinct(), "entities")
    real = waiting.select("kind", F.col("entity").alias("surrogate"))
    settled, attempt = None, 0
    while True:
        drawn = waiting.select(*identity, _draw(*map(F.col, identity), key, attempt).alias("surrogate"))
        taken = real if settled is None else real.unionByName(settled.select("kind", "surrogate"))
        first = (drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("entity", "gender")).alias("first"))
                 .select("kind", "surrogate", "first.*"))
        free = first.join(taken, ["kind", "surrogate"], "left_anti")
        now = write_and_reload(spark, free, "surrogates")
        settled = now if settled is None else settled.unionByName(now)
        waiting = write_and_reload(spark, waiting.join(now, identity, "left_anti"), "entities-left")
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others) with surrogates in the text, and ``n_replaced``.

    Entities are e-mail and IP addresses, phone, card, account and social security
    numbers, access keys and tokens, names after a title, and such full names where
    they stand without it in the same text. ``key`` is secret: who has it can test guesses. Equal entities get equal surrogates in all rows,
    different ones different surrogates. Null texts stay null; repeated rows are
    all kept; a column of the input called ``n_replaced`` is replaced.
    """
    spark = docs.sparkSession
    found = write_and_reload(spark, find_entities(docs), "found-entities")
    surrogates = assign_surrogates(found, key)
    written = F.concat(F.when(F.col("part") == 0, F.col("title")).otherwise(""),
                       _written_like(F.col("kind"), F.col("value"), F.col("surrogate")))
    # Dealt by text once; both groupings keep to that.
    words = (found.join(surrogates, ["kind", "entity", "gender"])
             .select("doc_id", "text_key", "place", F.struct("part", written.alias("new")).alias("one"))
             .repartition("doc_id", "text_key"))
    entities = words.groupBy("doc_id", "text_key", "place").agg(
        F.array_join(F.sort_array(F.collect_list("one"))["new"], " ").alias("new"))
    lists = (entities.groupBy(F.col("doc_id").alias("found_id"), "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("found_new")))
    joined = docs.join(lists, (docs["doc_id"].eqNullSafe(lists["found_id"]))
                       & (F.xxhash64(docs["text"]) == lists["text_key"]), "left")
    new = lists["found_new"]["new"]
    parts = F.zip_with(F.split(docs["text"], _pattern(docs["text"]), -1), new,
                       lambda old, between: F.concat(old, F.coalesce(between, F.lit(""))))
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("text", "n_replaced")]
    return joined.select(*kept, F.when(new.isNull(), docs["text"]).otherwise(F.array_join(parts, "")).alias("text"),
                         F.when(new.isNull(), 0).otherwise(F.size(new)).alias("n_replaced"))


def private_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data and secrets replaced.

    Without a ``key`` a new one is drawn and forgotten, so that nobody can trace the
    surrogates; give one to get the same surrogates in later runs.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return replace_entities(docs.select("doc_id", "text"), key or secrets.token_hex(32))

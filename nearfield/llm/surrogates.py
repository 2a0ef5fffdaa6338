"""Personal data replaced by keyed surrogates.

Emails, payment cards, US social security numbers, phone numbers, IPv4
addresses and names after a title are found with one pattern. The names found in a text
are then replaced wherever else they stand in it, with or without a title. Each
distinct entity gets one replacement of the same kind and format: separators, digit
counts, letter case and script stay, card numbers pass the same check digit,
addresses stay valid, and names keep the gender that their title tells. The
replacement follows from a secret key and the entity alone, so an entity reads
the same in every document. A check over all entities makes sure that no two
share a replacement and that none equals another real entity; those that do
are drawn anew. After a few draws the replacements grow longer, so that there
are enough for any number of entities.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfield.operators.spatial import durable
from nearfield.sources.tables import read_table

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "госпожа", "Mme", "Mlle", "Signora", "Lady", "Dame")
MALE_TITLES = ("Mr", "Herr", "Señor", "Monsieur", "господин", "Signor", "Sir", "Lord")
OTHER_TITLES = ("Dr", "Prof", "Professor", "Doctor", "доктор", "профессор")
ALL_TITLES = (*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES)
TITLES = "|".join(ALL_TITLES)
# Parts of names that are common words by themselves.
PARTICLES = ("Al", "Da", "De", "Del", "Der", "Di", "Du", "El", "La", "Le", "Van", "Von", "The")

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
CARD = r"(?<![0-9A-Za-z.-])(?:[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}|3[47][0-9]{13}|3[47][0-9]{2} [0-9]{6} [0-9]{5}|3[47][0-9]{2}-[0-9]{6}-[0-9]{5})(?![0-9A-Za-z])"
SOCIAL = r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])"
PHONE = r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9](?=(?:[ .-]?[0-9]{2,4}){3}))?(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9A-Za-z])|(?<![0-9A-Za-z.-])0[1-9](?:[ .-][0-9]{2}){4}(?![0-9A-Za-z])|(?<![0-9A-Za-z])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])|(?<![0-9A-Za-z.-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9A-Za-z.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9A-Za-z]|\.[0-9])"
NAME_WORD = rf"(?!(?:{TITLES})\b)\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}+(?:-\p{{Lu}}\p{{L}}+)*"
NAME = rf"(?<![\p{{L}}])(?:(?:{TITLES})\.? )+{NAME_WORD}(?: {NAME_WORD})?"
ENTITY = f"(?:{EMAIL}|{CARD}|{SOCIAL}|{PHONE}|{ADDRESS}|{NAME})"
# An entity without an @ or a title has a digit followed by five of these.
NUMBER_HINT = r"[0-9][0-9 ().-]{5}"

STRICT_DRAWS = 4  # each later draw is longer than the one before, so that a full format can't block the check
VALID_DRAWS = 24  # so many draws of an address have four parts

LOWER = "abcdefghijklmnopqrstuvwxyz"
CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
SYLLABLES = ("ba", "do", "fe", "ga", "ki", "lo", "mi", "na", "pe", "ra", "so", "ta", "ve", "za", "ru", "li")


def entities(text: Column) -> Column:
    """Entities of a text in order; an empty array if it has none or is null."""
    found = F.regexp_extract_all(text, F.lit(f"({ENTITY})"))
    possible = text.contains("@") | text.rlike(NUMBER_HINT)
    for title in ALL_TITLES:
        possible = possible | text.contains(title + " ") | text.contains(title + ". ")
    return F.when(possible, found).otherwise(F.array().cast("array<string>"))


def _is_name(entity: Column) -> Column:
    return entity.rlike(rf"^(?:{TITLES})\.? ")


def _is_title(word: Column) -> Column:
    return word.rlike(rf"^(?:{TITLES})\.?$")


def mention_pattern(found: Column) -> Column:
    """Pattern of all entities of a text and of the names among them where they stand alone; ``found`` are its entities."""
    words = F.flatten(F.transform(F.filter(found, _is_name), lambda e: F.split(e, " ")))
    names = F.array_distinct(F.filter(words, lambda w: ~_is_title(w) & ~w.isin(*PARTICLES)))
    alone = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}])"))
    return F.when(F.size(names) > 0, alone).otherwise(ENTITY)


def _name_parts(placed: DataFrame) -> DataFrame:
    """Each mention (``_list``, ``_place``, ``mention``) by its words: ``_part``, ``word``, and the ``entity`` that stands for it.

    The entity of a name's word is the word after a title of its gender. A word
    without such a title takes the first one that it has in the same text.
    Titles have no entity, and what isn't a name is one word.
    """
    mention, word = F.col("mention"), F.col("word")
    titled, other = _is_name(mention), mention.rlike(r"[0-9@]")
    title = (
        F.when(mention.rlike(rf"^(?:(?:{TITLES})\.? )*(?:{'|'.join(FEMALE_TITLES)})\.? "), FEMALE_TITLES[0])
        .when(mention.rlike(rf"^(?:(?:{TITLES})\.? )*(?:{'|'.join(MALE_TITLES)})\.? "), MALE_TITLES[0])
    )
    words = placed.select("*", F.posexplode(F.when(other, F.array(mention)).otherwise(F.split(mention, " "))).alias("_part", "word"))
    same = Window.partitionBy("_list", "word").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    told = F.coalesce(title, F.first(title, ignorenulls=True).over(same), F.lit(OTHER_TITLES[0]))
    entity = F.when(other, mention).when(~(titled & _is_title(word)), F.concat_ws(" ", told, word))
    return words.select("_list", "_place", "_part", "word", entity.alias("entity"))


def entity_kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email")
        .when(_is_name(entity), "name")
        .when(entity.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$"), "address")
        .when(entity.rlike(f"^{SOCIAL}$"), "social")
        .when(entity.rlike(f"^{CARD}$"), "card")
        .otherwise("phone")
    )


def _pick(values: str | tuple[str, ...], digest: Column, place: Column | int) -> Column:
    """One of the values, drawn by the digest for this place."""
    place = F.lit(place) if isinstance(place, int) else place
    choices = F.array(*(F.lit(v) for v in values))
    return F.element_at(choices, (F.pmod(F.xxhash64(digest, place), F.lit(len(values))) + 1).cast("int"))


def _same_format(text: Column, digest: Column, digits: str = "0123456789") -> Column:
    """Every letter and digit drawn anew within its script and case; other characters stay."""

    def draw(place: Column) -> Column:
        c = F.substr(text, place, F.lit(1))
        return (
            F.when(c.rlike("[0-9]"), _pick(digits, digest, place))
            .when(c.rlike(r"\p{IsCyrillic}") & (c == F.lower(c)), _pick(CYRILLIC, digest, place))
            .when(c.rlike(r"\p{IsCyrillic}"), F.upper(_pick(CYRILLIC, digest, place)))
            .when(c.rlike(r"\p{Lu}"), F.upper(_pick(LOWER, digest, place)))
            .when(c.rlike(r"\p{L}"), _pick(LOWER, digest, place))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), draw), "")


def _extra(draw: Column, strict: int = STRICT_DRAWS) -> Column:
    """How many characters, syllables or parts a draw has beyond the original's format."""
    return F.greatest(draw - strict + 1, F.lit(0))


def _longer(text: Column, digest: Column, draw: Column, more: str) -> Column:
    """The text and the draw's extra characters."""
    places = F.filter(F.sequence(F.lit(0), _extra(draw)), lambda i: i > 0)
    return F.concat(text, F.array_join(F.transform(places, lambda i: _pick(more, digest, -i)), ""))


def _email(entity: Column, digest: Column, key: str, draw: Column) -> Column:
    """A local part of the same format at a reserved domain, the same one for all of a domain's addresses."""
    domain = F.sha2(F.concat(F.lit(f"{key}|domain|"), F.lower(F.substring_index(entity, "@", -1))), 256)
    host = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda i: _pick(LOWER, domain, i)), "")
    local = _longer(_same_format(F.substring_index(entity, "@", 1), digest), digest, draw, LOWER)
    return F.concat(local, F.lit("@"), host, F.lit(".example."), _pick(("com", "net", "org"), domain, 0))


def _card(entity: Column, digest: Column) -> Column:
    """The issuer's digit and the grouping stay; the last digit makes the check sum valid."""
    drawn = F.concat(F.substr(entity, F.lit(1), F.lit(1)), F.expr("substring(_drawn, 2, length(_drawn) - 2)"))
    digits = F.regexp_replace(drawn, "[^0-9]", "")

    def add(total: Column, place: Column) -> Column:
        d = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(place % 2 == 1, doubled).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.concat(drawn, F.pmod(-total, F.lit(10)).cast("string"))


def _address(entity: Column, digest: Column, draw: Column) -> Column:
    """A valid address whose parts have as many digits as the original's."""

    def part(octet: Column, place: Column) -> Column:
        low = F.when(draw >= STRICT_DRAWS, 0).when(F.length(octet) == 3, 100).when(F.length(octet) == 2, 10).otherwise(0)
        count = F.when(draw >= STRICT_DRAWS, 256).when(F.length(octet) == 3, 156).when(F.length(octet) == 2, 90).otherwise(10)
        return (low + F.pmod(F.xxhash64(digest, place), count)).cast("string")

    parts = F.concat(F.split(entity, r"\."), F.array_repeat(F.lit("0"), _extra(draw, VALID_DRAWS)))
    return F.array_join(F.transform(parts, part), ".")


def _name(entity: Column, key: str, draw: Column) -> Column:
    """The title, then for each name an invented one of the same script, with an ending for the gender."""
    female, male = (entity.rlike(rf"^(?:{'|'.join(titles)})\.? ") for titles in (FEMALE_TITLES, MALE_TITLES))
    words = F.split(entity, " ")

    def invent(word: Column, place: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{key}|name|"), word, F.when(draw > 0, draw.cast("string")).otherwise("")), 256)
        stem = F.array_join(F.transform(F.sequence(F.lit(0), 2 + _extra(draw)), lambda i: _pick(SYLLABLES, digest, i)), "")
        ending = F.when(female, _pick(("na", "la", "ria"), digest, -1)).when(male, _pick(("n", "r", "ndo"), digest, -1)).otherwise(_pick(("s", "l", "t"), digest, -1))
        latin = F.concat(stem, ending)
        cyrillic = F.translate(latin, "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз")
        return F.when(place == 0, word).otherwise(F.initcap(F.when(word.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)))

    return F.array_join(F.transform(words, invent), " ")


def with_surrogates(table: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for each row of (``entity``, ``kind``, ``draw``)."""
    entity, digest, draw = F.col("entity"), F.col("_digest"), F.col("draw")
    drawn = table.withColumn("_digest", F.sha2(F.concat_ws("|", F.lit(key), "kind", F.lower("entity"), "draw"), 256)).withColumn(
        "_drawn", F.when(F.col("kind").isin("card", "phone", "social"), _longer(_same_format(entity, digest, "23456789"), digest, draw, "23456789"))
    )
    country = F.regexp_extract(entity, r"^(\+[0-9]{1,3})", 1)
    phone = F.concat(country, F.expr("substring(_drawn, length(regexp_extract(entity, '^(\\\\+[0-9]{1,3})', 1)) + 1)"))
    surrogate = (
        F.when(F.col("kind") == "email", _email(entity, digest, key, draw))
        .when(F.col("kind") == "card", _card(entity, digest))
        .when(F.col("kind") == "address", _address(entity, digest, draw))
        .when(F.col("kind") == "name", _name(entity, key, draw))
        .when(F.col("kind") == "phone", phone)
        .otherwise(F.col("_drawn"))
    )
    return drawn.withColumn("surrogate", surrogate).drop("_digest", "_drawn")


def surrogate_table(found: DataFrame, key: str) -> DataFrame:
    """(``entity``, ``kind``, ``surrogate``) for the distinct values of ``found.entity``, each surrogate once."""
    table = found.select("entity").distinct().select("entity", entity_kind(F.col("entity")).alias("kind"), F.lit(0).alias("draw"))
    table = durable(with_surrogates(table, key))
    while True:
        owners = table.groupBy("surrogate").agg(F.min("entity").alias("_owner"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        shared = table.join(owners, "surrogate").where("entity <> _owner").select("entity")
        real = table.select(F.col("entity").alias("surrogate"))
        taken = table.join(real, "surrogate", "left_semi").select("entity")
        again = durable(shared.union(taken).distinct())
        if again.isEmpty():
            return table.select("entity", "kind", "surrogate")
        redrawn = table.join(again, "entity", "left_semi").select("entity", "kind", (F.col("draw") + 1).alias("draw"))
        table = durable(table.join(again, "entity", "left_anti").unionByName(with_surrogates(redrawn, key)))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``n_replaced``.

    Texts without entities, empty and null ones stay as they are. Only texts
    with entities take part in a join, by their list of entities, so repeated
    rows and null keys need no care. A column named ``n_replaced`` is replaced.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    marked = docs.select(*(F.col(f"`{c}`") for c in columns), entities(F.col(text)).alias("_entities"))
    clean = marked.where("size(_entities) = 0").select(*columns, F.lit(0).alias("n_replaced"))
    hit = marked.where("size(_entities) > 0").withColumn("_pattern", mention_pattern(F.col("_entities")))
    again = F.regexp_extract_all(F.col(text), F.concat(F.lit("("), "_pattern", F.lit(")")))
    hit = hit.withColumn("_entities", F.when(F.col("_pattern") == ENTITY, F.col("_entities")).otherwise(again))
    hit = hit.withColumn("_list", F.sha2(F.array_join("_entities", "\n"), 256))

    lists = durable(hit.groupBy("_list").agg(F.first("_entities").alias("_entities")))
    parts = durable(_name_parts(lists.select("_list", F.posexplode("_entities").alias("_place", "mention"))))
    table = surrogate_table(parts.where("entity is not null"), key)
    # A name's word is replaced by the surrogate without the title that stands for its gender.
    new = F.when(F.col("kind") == "name", F.substring_index("surrogate", " ", -1)).otherwise(F.col("surrogate"))
    drawn = parts.join(table, "entity").select("_list", "_place", "_part", new.alias("new"))
    titles = parts.where("entity is null").select("_list", "_place", "_part", F.col("word").alias("new"))
    by_list = (
        drawn.unionByName(titles)
        .groupBy("_list", "_place")
        .agg(F.sort_array(F.collect_list(F.struct("_part", "new"))).alias("_words"))
        .groupBy("_list")
        .agg(F.sort_array(F.collect_list(F.struct("_place", F.array_join("_words.new", " ").alias("new")))).alias("_new"))
        .select("_list", F.col("_new.new").alias("_new"))
    )
    # The text between entities, each piece followed by the next surrogate.
    pieces = F.split(F.col(text), F.col("_pattern"), -1)
    replaced = F.array_join(F.flatten(F.zip_with(pieces, F.col("_new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    masked = hit.join(by_list, "_list").select(
        *(replaced.alias(c) if c == text else F.col(f"`{c}`") for c in columns), F.size("_new").alias("n_replaced")
    )
    return clean.unionByName(masked)


def documents_without_personal_data(spark: SparkSession, root: str, key: str = "corpus-surrogates") -> DataFrame:
    """Every document's text with personal data replaced by surrogates, and how many were replaced."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key)

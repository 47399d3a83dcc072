"""Personal data replaced by surrogates that read like the original.

E-mail addresses, phone, card, account and social-security numbers, IP addresses, access keys
and names of persons are found by pattern. Each gets a replacement drawn from a secret key
and the entity itself: letters stay letters of the same script and case, digits stay
digits, separators stay where they are, and a name keeps its gender and script. The same
entity has the same surrogate in every document and spelling.

A person is found by a title, or by a common given name before a surname. Given names and
surnames are replaced word by word, each by its own form, wherever else the document has them:
"Mr John Smith", "John" and "Smith" stay one person.

Before texts are rewritten, the distinct entities are checked: no two may share a surrogate,
and no surrogate may be an entity of the corpus. Those that clash draw again. Only texts
with such an entity are joined with the new draws; all others are rewritten where they are read.

Only built-in column functions run on the rows.

Defined results: null texts stay null and empty ones empty; repeated rows are rewritten alike;
all columns but the text stay as they are; texts without personal data are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.quality import let
from crashsift.session import checkpoint_root, spread

MALE_TITLES = ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta", "Dra", "Госпожа", "Κυρία"]
#: Titles of men and women alike.
OTHER_TITLES = ["Dr", "Prof", "Mx", "Doctor", "Professor", "Doktor", "Docteur", "Professeur", "Profesor", "Доктор", "Профессор", "Καθηγητής"]
#: Titles that may have a full stop; after one of the others a stop ends the sentence.
SHORT_TITLES = {"Mr", "Mrs", "Ms", "Mx", "Sr", "Sra", "Srta", "Mme", "Mlle", "Dr", "Dra", "Prof"}
#: Common given names of men and women by language, without those that are everyday words or places too.
GIVEN_NAMES = {
    "en": ("Adam Andrew Anthony Benjamin Brian Charles Christopher Daniel David Edward Eric George Henry Jack Jacob James Jason Jeffrey John Jonathan Joseph Joshua Kenneth Kevin Matthew Michael Nicholas Oliver Patrick Paul Peter Richard Robert Ronald Ryan Samuel Scott Simon Stephen Steven Thomas Timothy William",
           "Alice Amanda Amy Anna Ashley Barbara Carol Catherine Deborah Donna Dorothy Elizabeth Emily Emma Hannah Helen Jane Jennifer Jessica Karen Kimberly Laura Linda Lisa Lucy Margaret Mary Megan Melissa Michelle Nancy Nicole Olivia Pamela Patricia Rachel Rebecca Ruth Sandra Sarah Sharon Stephanie Susan Vera"),
    "de": ("Alexander Andreas Bernd Dieter Dirk Felix Florian Franz Friedrich Fritz Günter Hans Heinrich Heinz Helmut Holger Jan Jens Jonas Jürgen Karl Klaus Lukas Manfred Markus Martin Matthias Maximilian Otto Ralf Rainer Sebastian Stefan Sven Tobias Torsten Uwe Walter Werner Wolfgang",
           "Andrea Angelika Anja Anke Annette Birgit Brigitte Christa Christina Claudia Elke Erika Eva Franziska Gabriele Gisela Greta Heike Helga Ingrid Johanna Julia Jutta Karin Katharina Katrin Lena Maria Marie Monika Nadine Petra Renate Sabine Silke Simone Susanne Tanja Ursula Ute"),
    "fr": ("Alain Antoine Arnaud Bernard Bruno Christophe Claude Didier Dominique Émile Éric Étienne Fabrice François Frédéric Gérard Gilles Guillaume Guy Henri Jacques Jean Jérôme Julien Laurent Louis Luc Marc Marcel Michel Nicolas Olivier Pascal Philippe Pierre René Sébastien Thierry Yves",
           "Agnès Amélie Anne Aurélie Camille Caroline Cécile Céline Chantal Christine Corinne Élodie Émilie Françoise Geneviève Hélène Isabelle Jacqueline Jeanne Juliette Léa Louise Lucie Manon Martine Mathilde Monique Nathalie Pauline Sandrine Sophie Suzanne Sylvie Valérie Véronique Virginie"),
    "es": ("Alberto Alejandro Alfonso Álvaro Andrés Antonio Carlos Diego Eduardo Enrique Fernando Francisco Gonzalo Ignacio Javier Joaquín Jorge José Juan Luis Manuel Mario Miguel Pablo Pedro Rafael Ramón Raúl Ricardo Roberto Rubén Sergio Vicente Víctor",
           "Alicia Ana Beatriz Carmen Cristina Dolores Elena Francisca Inés Irene Isabel Josefa Juana Lucía Luisa Marta María Montserrat Nuria Paula Raquel Rocío Rosa Silvia Susana Teresa Yolanda"),
    "ru": ("Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Сергей Юрий",
           "Александра Анастасия Анна Валентина Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна Юлия"),
    "el": ("Αλέξανδρος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Πέτρος", "Αικατερίνη Άννα Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία"),
}
MEN, WOMEN = (sorted({name for both in GIVEN_NAMES.values() for name in both[i].split()}) for i in (0, 1))
STEMS = ["Al", "Ber", "Cor", "Dor", "El", "Fer", "Gis", "Hel", "Is", "Jor", "Kar", "Lor", "Mar", "Nor", "Or", "Pet", "Ros", "Sel", "Tam", "Ver", "Wil", "Zel"]
#: Given names by script and gender, and parts that surnames are put together from.
NAMES = {
    "latin": ([a + b for a in STEMS for b in ("bert", "fred", "ian", "ino", "mund", "olf", "win")],
              [a + b for a in STEMS for b in ("anda", "ella", "etta", "iana", "ina", "inda", "onia")],
              ["bar", "del", "fen", "gor", "hal", "kin", "lam", "mor", "nes", "pol", "ran", "sel", "tor", "ven", "wil", "zan"]),
    "cyrillic": (["Антон", "Борис", "Иван", "Олег", "Павел", "Роман"], ["Анна", "Вера", "Елена", "Ирина", "Мария", "Ольга"],
                 ["бар", "вел", "гор", "дан", "кор", "лин", "мар", "нов", "пол", "ров", "сел", "тер"]),
    "greek": (["Γιάννης", "Κώστας", "Νίκος", "Πέτρος"], ["Άννα", "Ελένη", "Μαρία", "Σοφία"],
              ["βαρ", "γορ", "δελ", "καλ", "λαμ", "μαρ", "νικ", "παπ", "σαρ", "τερ"]),
}

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _any_of(words: list[str]) -> str:
    """A pattern for one of the words, the longest first, that looks at those with the right first letter only."""
    return "(?:" + "|".join(f"{a}(?:{'|'.join(sorted((w[1:] for w in words if w[0] == a), key=lambda w: (-len(w), w)))})" for a in sorted({w[0] for w in words})) + ")"


ALL_TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES
#: Parts that may repeat without limit never give back what they took (*+ and ++): Java would need stack for each repetition.
SPACE = r"[ \u00A0\u202F\n]"
TITLE = rf"(?:(?:{_any_of([t for t in ALL_TITLES if t in SHORT_TITLES])}\.?|M\.|{_any_of([t for t in ALL_TITLES if t not in SHORT_TITLES])}){SPACE})"
#: Degrees between a title and a name.
DEGREE = rf"(?:(?:med|phil|jur|rer|nat|pol|oec|habil|Ing|h|c)\. ?)"
#: Words that begin a sentence rather than a name.
NO_NAME = "(?:The|An?|And|But|In|On|At|He|She|It|We|They|This|That|Der|Die|Das|Er|Sie|Es|Wir|Ich|Und|Im|Am|Les?|La|Ils?|Elles?|Une?|Et|El|L[ao]s|Una|En|Y)"
WORD = rf"(?!{NO_NAME}(?!\p{{L}}))\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}+"
PARTICLE = rf"(?:(?:[Vv][ao]n|[Vv]om|zur?|[Dd](?:e[lrns]?|ella|[aiou])|[Ll][ae]|[Tt]e[nr]){SPACE})"
SURNAME = rf"{PARTICLE}{{0,3}}{WORD}(?:-{WORD})*+"
GIVEN = rf"{_any_of(MEN + WOMEN)}(?!\p{{L}})(?:-{WORD})?"
INITIALS = rf"(?:\p{{Lu}}\.{SPACE}?)*+"
#: Known given names and a surname; after a title also one or two other names.
FULL_NAME = rf"{GIVEN}{SPACE}(?:{GIVEN}{SPACE}(?={INITIALS}{PARTICLE}{{0,3}}{WORD}))*+{INITIALS}{SURNAME}"
PERSON = rf"(?<![\p{{L}}\d])(?=\p{{Lu}})(?:{TITLE}++{DEGREE}*+{INITIALS}(?:{FULL_NAME}|{SURNAME}(?:{SPACE}{INITIALS}{SURNAME})?)|{FULL_NAME})"
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = rf"(?<!\.){OCTET}(?:\.{OCTET}){{3}}(?![\p{{L}}\d]|\.\d)"
SECRET = r"(?:[0-9a-fA-F]{32,128}|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][0-9A-Za-z_-]{16,})(?![\p{L}\d])"
HEX = "[0-9a-fA-F]{1,4}"
#: All eight groups, or fewer around a double colon with a digit somewhere.
IPV6 = rf"(?<!:)(?:{HEX}(?::{HEX}){{7}}|(?=[a-fA-F:]*\d){HEX}(?::{HEX}){{0,6}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\p{{L}}\d]|:[\p{{L}}\d])"
#: What may stand between two digits of a phone number, and what may not follow the last.
GAP, PHONE_END = r"(?:[ \u00A0\u202F]?\(|\)?[ \u00A0\u202F./-]?)", r"(?![\p{L}\d]|[.-]\d)"
#: No date, and not the middle of one.
NO_DATE = r"(?<!\d[./:-])(?![0-3]?\d[./ -][01]?\d[./ -](?:19|20)\d\d(?!\d))"
#: Numbers with a known count of digits come first, so that they don't take in a number that follows.
PHONE = r"(?<![.+])(?:" + "|".join([
    rf"\+1{GAP}\d{{3}}(?:{GAP}\d){{7}}{PHONE_END}",
    rf"(?:(?:\+|00)33{GAP}(?:\(?0{GAP})?|{NO_DATE}0)[1-9](?:{GAP}\d\d){{4}}{PHONE_END}",
    rf"(?:\+|00)[1-9](?:{GAP}\d){{6,14}}{PHONE_END}",
    rf"(?:\d{{2,4}}[ .-]|\(\d{{2,4}}\)[ .-]?)\d{{3,4}}[ .-]\d{{3,4}}{PHONE_END}",
    rf"{NO_DATE}\(?0[1-9](?:{GAP}\d){{7,10}}{PHONE_END}",
]) + ")"
SOCIAL = r"(?<!-)\d{3}-\d{2}-\d{4}(?![\p{L}\d-])"
CARD = r"\d(?:[ -]?\d){12,18}(?![\p{L}\d])"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])"
#: Every entity but names. It starts where no letter or digit stands before it; what starts with a digit, a plus or a bracket is tried apart.
ENTITY = (
    rf"(?<![\p{{L}}\d])(?:(?=[\d+(])(?:{'|'.join([IP, IPV6, SECRET, CARD, SOCIAL, PHONE])})"
    rf"|(?<![._%+-]){EMAIL}|(?=\p{{L}})(?:{'|'.join([IPV6, SECRET, ACCOUNT])}))"
)
#: A quick test that every text with such an entity passes.
HINT = r"[\d@]"
NAME_KINDS = ("man", "woman", "surname")


def kind_of(entity: Column) -> Column:
    """email, ip, ipv6, secret or number."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), "ip")
        .when(entity.contains(":"), "ipv6")
        .when(entity.rlike(r"^([0-9a-fA-F]{32,128}|AKIA.*|[a-z]+[-_].*)$"), "secret")
        .otherwise("number")
    )


def _all_groups(address: Column) -> Column:
    """An IPv6 address with all eight groups of four digits, in lower case."""
    part = lambda i: F.array_remove(F.split(F.coalesce(F.get(F.split(address, "::"), F.lit(i)), F.lit("")), ":"), "")
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), F.lit(8) - F.size(part(0)) - F.size(part(1))))
    return F.array_join(F.transform(F.concat(part(0), zeros, part(1)), lambda g: F.lpad(F.lower(g), 4, "0")), ":")


def same_form(entity: Column, kind: Column) -> Column:
    """One spelling for all spellings of an entity."""
    return (
        F.when(kind == "number", F.regexp_replace(F.upper(entity), r"[ \u00A0\u202F()./-]", ""))
        .when(kind == "ipv6", _all_groups(entity))
        .otherwise(F.lower(entity))
    )


def _draw(seed: Column, place: Column | int, count: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(count)).cast("int")


def _pick(values: list[str], seed: Column, place: int) -> Column:
    return F.get(F.array(*map(F.lit, values)), _draw(seed, place, len(values)))


def _letters(text: Column, seed: Column, hexadecimal: Column) -> Column:
    """Replace letters and digits one by one; the n-th of them depends on the seed and n only."""
    letter = lambda first, count, at: F.char(F.lit(ord(first)) + _draw(seed, at, count)) if ord(first) < 256 else F.get(
        F.array(*[F.lit(chr(ord(first) + i)) for i in range(count)]), _draw(seed, at, count)
    )

    def new(c: Column, at: Column) -> Column:
        return (
            F.when(c.rlike(r"\d"), _draw(seed, at, 10).cast("string"))
            .when(hexadecimal & c.rlike("[a-f]"), letter("a", 6, at))
            .when(hexadecimal & c.rlike("[A-F]"), letter("A", 6, at))
            .when(c.rlike(r"\p{IsCyrillic}"), F.when(c.rlike(r"\p{Lu}"), letter("А", 32, at)).otherwise(letter("а", 32, at)))
            .when(c.rlike(r"\p{IsGreek}"), F.when(c.rlike(r"\p{Lu}"), letter("Α", 17, at)).otherwise(letter("α", 17, at)))
            .when(c.rlike(r"\p{Lu}"), letter("A", 26, at))
            .when(c.rlike(r"\p{L}"), letter("a", 26, at))
            .otherwise(c)
        )

    replaced = F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""), ""), new)
    return F.array_join(F.zip_with(F.split(text, r"[\p{L}\p{N}]", -1), replaced, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))), "")


def _name(entity: Column, seed: Column, draw: Column, kind: Column) -> Column:
    """A given name or a surname that gets longer with every draw; in capitals if the entity is."""
    draws = F.sequence(F.lit(0), draw)

    def named(script: str) -> Column:
        men, women, parts = NAMES[script]
        one_of = lambda values, at: F.get(F.array(*map(F.lit, values)), _draw(seed, at, len(values)))
        given = lambda values: F.array_join(F.transform(draws, lambda i: one_of(values, i)), "-")
        longer = F.array_join(F.transform(draws, lambda i: one_of(parts, i + 4)), "")
        surname = F.initcap(F.concat(*[_pick(parts, seed, i) for i in (1, 2, 3)], longer))
        return F.when(kind == "man", given(men)).when(kind == "woman", given(women)).otherwise(surname)

    name = F.when(entity.rlike(r"\p{IsCyrillic}"), named("cyrillic")).when(entity.rlike(r"\p{IsGreek}"), named("greek")).otherwise(named("latin"))
    return let(name, lambda n: F.when(entity == F.upper(entity), F.upper(n)).otherwise(n))


def surrogate(entity: Column, kind: Column, form: Column, draw: Column, key: str) -> Column:
    """The replacement of an entity at its ``draw``-th draw (from 0)."""

    def drawn(seed: Column) -> Column:
        fixed = F.when(kind == "number", F.regexp_extract(entity, r"^(\+\d|\(?00?|[A-Z]{2}(?=\d)|)", 0)).otherwise("")
        end = F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]*$", 0)).otherwise("")
        body = F.substr(entity, F.length(fixed) + 1, F.length(entity) - F.length(fixed) - F.length(end))
        address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_draw(seed, i, 254) + 1).cast("string")), ".")
        groups = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.lower(F.lpad(F.hex(_draw(seed, i, 65536)), 4, "0"))), ":")
        hexadecimal = (kind == "secret") & entity.rlike("^[0-9a-fA-F]+$")
        return (
            F.when(kind == "ip", address)
            .when(kind == "ipv6", groups)
            .when(kind.isin(*NAME_KINDS), _name(entity, seed, draw, kind))
            .otherwise(F.concat(fixed, let(body, lambda b: _letters(b, seed, hexadecimal)), end))
        )

    return let(F.sha2(F.concat_ws("\n", F.lit(key), kind, form, draw.cast("string")), 256), drawn)


def _names(text: Column) -> Column:
    """(word, form, kind) of each different word in the names of persons."""

    def words(person: Column) -> Column:
        name = F.regexp_replace(person, rf"^{TITLE}*+{DEGREE}*+{INITIALS}", "")
        titled = F.when(person.rlike(rf"^{_any_of(FEMALE_TITLES)}\b"), "woman").when(person.rlike(rf"^(?:M\.|{_any_of(MALE_TITLES)}\b)"), "man")

        def kinds(own: Column) -> Column:
            ends_in_a = lambda w: F.when(w.rlike("[aaяαά]$"), "woman").otherwise("man")
            kind = lambda w, i: (
                F.when(w.isin(MEN), "man").when(w.isin(WOMEN), "woman")
                .when((i == 0) & own["several"], F.coalesce(own["titled"], ends_in_a(w))).otherwise("surname")
            )
            return F.transform(F.regexp_extract_all(own["name"], F.lit(WORD), F.lit(0)), lambda w, i: F.concat_ws("\n", w, kind(w, i)))

        return let(let(name, lambda n: F.struct(n.alias("name"), titled.alias("titled"), n.rlike(rf"^{WORD}{SPACE}").alias("several"))), kinds)

    # as strings, equal words are dropped in one pass
    every = F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), words)))
    part = lambda entry, i: F.get(F.split(entry, "\n"), F.lit(i))
    return F.transform(every, lambda entry: F.struct(part(entry, 0).alias("word"), F.lower(part(entry, 0)).alias("form"), part(entry, 1).alias("kind")))


def _pattern(names: Column) -> Column:
    """What to replace in a text: all entities, and every mention of its names, also in capitals or with an s."""
    word = names.getField("word")
    spellings = F.array_distinct(F.concat(word, F.transform(word, F.initcap), F.transform(word, F.upper)))
    mention = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\d])(?:"), F.array_join(F.reverse(F.array_sort(spellings)), "|"), F.lit(r")(?=[sS]?(?![\p{L}\d]))"))
    return F.when(F.size(names) > 0, mention).otherwise(ENTITY)


def _with_entities(text: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` of the pattern for a text and the (entity, kind, form) that it finds there, in order."""

    def found(names: Column, pattern: Column) -> Column:
        def known(forms: Column, entity: Column) -> Column:
            at = F.array_position(forms, F.lower(entity)).cast("int")
            other = lambda kind: F.struct(entity.alias("entity"), kind.alias("kind"), same_form(entity, kind).alias("form"))
            return let(at, lambda i: let(F.when(i > 0, F.get(names, i - 1).getField("kind")).otherwise(kind_of(entity)), other))

        entities = let(names.getField("form"), lambda forms: F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda entity: known(forms, entity)))
        return F.when((F.size(names) > 0) | text.rlike(HINT), entities).otherwise(F.array().cast("array<struct<entity: string, kind: string, form: string>>"))

    return let(_names(text), lambda names: let(_pattern(names), lambda pattern: let(found(names, pattern), lambda entities: body(pattern, entities))))


def settle_draws(entities: DataFrame, key: str) -> DataFrame:
    """(kind, form, draw) of the entities (kind, form: distinct) that must not keep their first draw.

    In each round, all but one of those that share a surrogate, and any whose surrogate is an
    entity itself, draw again. A round reads one row for each distinct entity.
    """
    sort = F.when(F.col("kind").isin(*NAME_KINDS), "name").otherwise(F.col("kind")).alias("sort")
    real = entities.select(sort, F.lower("form").alias("taken")).distinct()
    current = entities.withColumn("draw", F.lit(0))
    while True:
        made = current.withColumn("sort", sort).withColumn("taken", F.lower(same_form(surrogate(F.col("form"), F.col("kind"), F.col("form"), F.col("draw"), key), F.col("kind"))))
        first = made.groupBy("sort", "taken").agg(F.min(F.struct("form", "kind")).alias("_first"), F.count(F.lit(1)).alias("_n"))
        shared = made.join(first.where("_n > 1"), ["sort", "taken"]).where(F.struct("form", "kind") != F.col("_first")).select("kind", "form")
        again = shared.unionByName(made.join(real, ["sort", "taken"], "left_semi").select("kind", "form")).distinct().checkpoint(eager=True)
        if again.isEmpty():
            return current.where("draw > 0")
        current = (
            current.join(again.withColumn("_again", F.lit(1)), ["kind", "form"], "left")
            .select("kind", "form", (F.col("draw") + F.coalesce("_again", F.lit(0))).alias("draw"))
            .checkpoint(eager=True)
        )


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text."""
    checkpoint_root(docs.sparkSession)
    text = F.col(text_col)
    found = lambda rows: _with_entities(rows, lambda _, entities: entities)
    known = (
        spread(docs.select(text.alias("_text"))).select(F.explode(found(F.col("_text"))).alias("e"))
        .select("e.kind", "e.form")
        .distinct()
        .checkpoint(eager=True)
    )
    redrawn = settle_draws(known, key)

    def rewrite(text: Column, draw_of) -> Column:
        new = lambda e: surrogate(e.getField("entity"), e.getField("kind"), e.getField("form"), draw_of(e.getField("kind"), e.getField("form")), key)
        joined = lambda pattern, e: F.array_join(F.zip_with(F.split(text, pattern, -1), F.transform(e, new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        return _with_entities(text, lambda pattern, e: F.when(F.size(e) > 0, joined(pattern, e)).otherwise(text))

    if redrawn.isEmpty():
        return spread(docs).withColumn(text_col, rewrite(text, lambda kind, form: F.lit(0)))
    name = lambda kind, form: F.concat(kind, F.lit(" "), form)
    touched = (
        docs.select(F.xxhash64(text).alias("_key"), F.explode(found(text)).alias("e"))
        .select("_key", "e.kind", "e.form")
        .distinct()
        .join(redrawn, ["kind", "form"])
        .groupBy("_key")
        .agg(F.map_from_entries(F.collect_list(F.struct(name(F.col("kind"), F.col("form")), "draw"))).alias("_draws"))
    )
    whole = docs.select(F.xxhash64(text).alias("_key"), text.alias("_text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")).join(touched, "_key", "left")
    new = rewrite(F.col("_text"), lambda kind, form: F.coalesce(F.try_element_at("_draws", name(kind, form)), F.lit(0)))
    return whole.select(*[(new if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])

"""Personal data replaced by keyed pseudonyms of the same format.

Card numbers, telephone numbers, IPv4 addresses, e-mail addresses, dates and
long hexadecimal secrets are found by pattern, validated, and permuted by a
Feistel network within their format: the same value gives the same pseudonym
in every document, different numbers and dates give different ones, and a card
number keeps a right check digit. Names of e-mail addresses and secrets have no
format to keep and are replaced by keyed hashes, cut to their length. All work is
done by SQL functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
# One alternative per kind. Digits around a number rule it out.
# Names start where no name letter precedes and are never cut short, so a long word is read once.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = (
    r"(?:\+\d{1,3}[ .-]?\(\d{1,4}\)(?:[ .-]?\d{2,4}){2,4}(?!\d)|\+\d{1,4}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
    r"|\(\d{2,5}\)[ -]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<!\d)(?<!\d[ .-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![ .-]?\d))"
)
IPV4 = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.]*\d)"
DATE = (
    r"(?:(?<!\d)(?:19|20)\d\d(?:-\d\d-|/\d\d?/|\.\d\d?\.)\d\d?(?!\d)"
    r"|(?<!\d)(?<!\d[/.-])\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)(?:19|20)\d\d(?!\d))"
)
SECRET = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
# A run of digits in groups; a card is any row of its groups with a right check digit.
RUN = r"(?<!\d)\d(?:[ -]?\d){12,}+"
ISSUED = r"^(?:4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[0689]\d{12}|35\d{14}|6\d{15,18})$"
ANY = "|".join([EMAIL, PHONE, IPV4, DATE, SECRET, RUN])
# 1900-01-01 to 2099-12-31 is 17 x 4297 days.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Permutes a pair of numbers below ``sizes``; each round adds to one half
    a keyed hash of the other."""
    p, q = (s.cast("long") for s in sizes)

    def mixed(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, other, p, q), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state: Column, turn: Column) -> Column:
        a, b = state["a"], state["b"]
        even = turn % 2 == 0
        return F.struct(
            F.when(even, (a + mixed(turn, b) % p) % p).otherwise(a).alias("a"),
            F.when(even, b).otherwise((b + mixed(turn, a) % q) % q).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), step)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, up to 36."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = (F.pow(F.lit(10.0), half), F.pow(F.lit(10.0), n - half))
    out = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, n - half), sizes, key, kind)
    moved = F.concat(F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), n - half, "0"))
    return F.when(n >= 2, moved).otherwise(digits)


def luhn_sum(digits: Column) -> Column:
    """The checksum of card numbers, before taking it modulo 10."""
    each = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b)


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order."""
    marks = F.split(shape, "")
    out = F.aggregate(
        marks,
        F.struct(F.lit("").alias("s"), F.lit(1).alias("i")),
        lambda a, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(a["s"], digits.substr(a["i"], F.lit(1))).alias("s"), (a["i"] + 1).alias("i"))).otherwise(
            F.struct(F.concat(a["s"], c).alias("s"), a["i"].alias("i"))
        ),
    )
    return out["s"]


def replace_each(value: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``value`` with every match of ``pattern`` changed."""
    found = F.transform(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), change)
    return F.array_join(F.zip_with(F.split(value, pattern, -1), found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def card_pseudonym(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return refill(found, F.concat(body, check.cast("string")))


def phone_pseudonym(found: Column, key: str) -> Column:
    """Keeps the country code; numbers of a wrong length stay."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    prefix = F.when(found.startswith("+"), F.greatest(F.lit(1), F.length(F.regexp_extract(found, r"^\+(\d{1,3})(?!\d)", 1)))).otherwise(0)
    moved = refill(found, F.concat(digits.substr(F.lit(1), prefix), permute_digits(digits.substr(prefix + 1, F.length(digits)), key, "phone")))
    return F.when(F.length(digits).between(8, 15), moved).otherwise(found)


def date_pseudonym(found: Column, key: str) -> Column:
    """Another day in the same notation: without leading zeros where ``found``
    has a single digit. Days that don't exist stay. The month comes first only
    where the second number can't be one."""
    parts = F.split(found, "[/.-]")
    year_first, month_first = F.length(parts[0]) == 4, parts[1].cast("int") > 12
    padded = F.array_join(F.transform(parts, lambda p: F.when(F.length(p) == 1, F.concat(F.lit("0"), p)).otherwise(p)), "-")
    iso = F.when(year_first, padded).when(month_first, F.concat_ws("-", padded.substr(7, 4), padded.substr(1, 5))).otherwise(
        F.concat_ws("-", padded.substr(7, 4), padded.substr(4, 2), padded.substr(1, 2))
    )
    day = F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], tuple(map(F.lit, DAY_HALVES)), key, "date")
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAY_HALVES[1] + moved["b"]).cast("int"))
    mark = F.regexp_extract(found, "[/.-]", 0)
    short = F.exists(parts, lambda p: F.length(p) == 1)

    def written(year: str, month: str, day: str) -> Column:
        return F.when(year_first, F.date_format(date, f"{year}-{month}-{day}")).when(month_first, F.date_format(date, f"{month}-{day}-{year}")).otherwise(
            F.date_format(date, f"{day}-{month}-{year}")
        )

    written = F.when(short, written("yyyy", "M", "d")).otherwise(written("yyyy", "MM", "dd"))
    return F.coalesce(F.replace(written, F.lit("-"), mark), found)


def run_pseudonym(run: Column, key: str) -> Column:
    """A run of digit groups with its cards replaced, those of known issuers
    first, then the longest; telephone numbers and dates in the rest as well."""
    groups = F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0))

    def cards(groups: Column) -> Column:
        def starting(at: Column) -> Column:
            def row(n: Column) -> Column:
                digits = F.regexp_replace(F.array_join(F.slice(groups, at, n), ""), "[^0-9]", "")
                return F.struct((~digits.rlike(ISSUED)).alias("other"), (-F.length(digits)).alias("size"), at.alias("at"), (at + n).alias("end"), digits.alias("digits"))

            return F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - at + 1)), row)

        rows = F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), starting))
        return F.array_sort(F.filter(rows, lambda c: c["size"].between(-19, -13) & F.when(c["size"].between(-19, -13), luhn_sum(c["digits"]) % 10 == 0)))

    def chosen(found: Column) -> Column:
        none = F.filter(found, lambda c: F.lit(False))
        return F.aggregate(found, none, lambda kept, c: F.when(F.exists(kept, lambda k: (k["at"] < c["end"]) & (c["at"] < k["end"])), kept).otherwise(F.concat(kept, F.array(c))))

    def rest(text: Column) -> Column:
        return replace_each(text, f"{PHONE}|{DATE}", lambda m: F.when(m.rlike(f"^{DATE}$"), date_pseudonym(m, key)).otherwise(phone_pseudonym(m, key)))

    def joined(groups: Column, kept: Column) -> Column:
        """The cards in order, each after the groups since the one before it."""
        ordered = F.array_sort(F.transform(kept, lambda c: F.struct(c["at"].alias("at"), c["end"].alias("end"))))
        last = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        between = lambda a, b: F.array_join(F.slice(groups, a, b - a), "")
        done = lambda state, c: F.struct(
            F.concat(state["text"], rest(between(state["next"], c["at"])), card_pseudonym(between(c["at"], c["end"]), key)).alias("text"), c["end"].alias("next")
        )
        return F.aggregate(ordered, last, done, lambda state: F.concat(state["text"], rest(between(state["next"], F.size(groups) + 1))))

    once = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))
    return once(groups, lambda g: once(chosen(cards(g)), lambda kept: joined(g, kept)))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; values that fail their check stay."""
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    ip = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (F.lit(65536), F.lit(65536)), key, "ip")
    address = F.concat_ws(".", F.floor(ip["a"] / 256), ip["a"] % 256, F.floor(ip["b"] / 256), ip["b"] % 256)

    def named(value: Column, kind: str) -> Column:
        """Letters and digits drawn from a keyed hash, as many as the value has."""
        return F.substring(F.repeat(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), F.lower(value)), 256), 2), 1, 64).substr(F.lit(1), F.length(value))

    email = F.concat(named(F.regexp_extract(found, "^([^@]*)@", 1), "email"), F.lit("@"), F.regexp_extract(found, "@(.*)$", 1))
    return (
        F.when(found.rlike("@"), email)
        .when(found.rlike(f"^{IPV4}$"), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(found))
        .when(found.rlike(f"^{DATE}$"), date_pseudonym(found, key))
        .when(found.rlike(f"^{PHONE}$"), phone_pseudonym(found, key))
        .when(found.rlike(f"^{SECRET}$"), named(found, "secret"))
        .otherwise(run_pseudonym(found, key))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by pseudonyms under
    ``key``. Texts without any, NULL and empty ones stay as they are, and so
    does every other column."""
    value = F.col(text)
    joined = replace_each(value, ANY, lambda m: pseudonym(m, key))
    # Every kind holds a digit or an at sign, which most texts lack.
    return docs.withColumn(text, F.when(value.rlike("[0-9@]") & value.rlike(ANY), joined).otherwise(value))

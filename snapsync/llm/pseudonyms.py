"""Format-preserving pseudonyms for personal data in texts.

E-mail names, phone, card, bank account (IBAN) and social security numbers, IP
addresses, dates, hexadecimal keys and access tokens are found by pattern,
validated, and replaced by another value of the same format.  The replacement is
a keyed permutation (a Feistel network) of the value's digits, so equal values
get equal pseudonyms in every document, and different values never share one.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyz"


def _alphabets() -> list[str]:
    """Lower-case letters beyond ASCII: those with one capital, and those without, of each range of scripts."""
    edges = [0x80, 0x250, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0xE00, 0x1000, 0x1E00, 0x1F00, 0x2000]
    found = []
    for first, end in zip(edges, edges[1:]):
        letters = [c for c in map(chr, range(first, end)) if c.isalpha() and c.lower() == c]
        cased = [c for c in letters if c.upper() != c and c.upper().lower() == c]
        found += ["".join(cased), "".join(c for c in letters if c not in cased)]
    return [a for a in found if a]


ALPHABETS = _alphabets()
#: Scripts with many signs, by their first code point and number of signs: kana, Chinese and Korean.
SIGNS = [(0x3041, 86), (0x30A1, 90), (0x3400, 6592), (0x4E00, 20989), (0xAC00, 11172)]
LETTERS = SYMBOLS + "".join(ALPHABETS)

#: Candidate values; possessive repeats keep the search linear in the text's length.
EMAIL = r"[\p{L}\p{N}_%+-]++(?:\.[\p{L}\p{N}_%+-]++)*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CARD = r"\d{13,19}+|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"
KEY = r"[0-9a-f]{32,64}+|[0-9A-F]{32,64}+"
#: Access tokens by the marks that services put before them, which stay.
TOKEN_MARKS = "gh[opsru]_|github_pat_|glpat-|xox[abprs]-|sk-|AKIA|ASIA|AIza"
TOKEN = rf"(?:{TOKEN_MARKS})[A-Za-z0-9_-]{{16,255}}+"
HEX = "[0-9A-Fa-f]{1,4}"
IP6 = rf"(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|(?:{HEX}:){{2,7}}:"
OCTET = r"(?:0|[1-9]\d{0,2}+)"
IP = rf"{OCTET}(?:\.{OCTET}){{3}}"
#: Months in English, German, French and Spanish.
MONTHS = [*"january february march april may june july august september october november december".split(),
          *"januar februar märz april mai juni juli august september oktober november dezember".split(),
          *"janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split(),
          *"enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()]
MONTH = f"(?iu:{'|'.join(dict.fromkeys(MONTHS))})"
WORDED_DATE = rf"\d{{1,2}}(?:\.| de)? {MONTH}(?: de)? \d{{4}}|{MONTH} \d{{1,2}}, \d{{4}}"
DATE = rf"\d{{4}}([-/])\d\d\1\d\d|\d{{1,2}}\.\d{{1,2}}\.\d{{4}}|\d{{1,2}}/\d{{1,2}}/\d{{4}}|{WORDED_DATE}"
SSN = r"\d{3}-\d\d-\d{4}"
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {15: "NO", 16: "BE", 18: "DK|FI|NL", 19: "SI", 20: "AT|EE|LT|LU", 21: "CH|HR|LI|LV", 22: "BG|DE|GB|IE",
                  24: "AD|CZ|ES|RO|SE|SK", 25: "PT", 26: "TR", 27: "FR|GR|IT|MC|SM", 28: "CY|HU|PL", 31: "MT"}
IBAN = "|".join(rf"(?:{names})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_COUNTRIES.items())
#: French, German and Spanish numbers without a country code.
NATIONAL = (r"0[1-9](?:[ .-]?\d\d){4}|01[5-7]\d{8,9}"
            r"|(?:0[1-9]\d{1,3}(?: ?[/-] ?| )|\(0[1-9]\d{1,3}\) ?)\d{3,8}(?:[ -]\d{2,5}){0,2}"
            r"|[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})")
PHONE = (r"\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,2}"
         r"|(?:\+|00)\d{1,3}(?:[ .-]?\d{2,4}){2,4}|[2-9]\d\d [2-9]\d\d \d{4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
         rf"|{NATIONAL}")
#: Groups are counted over the whole pattern, in which cards come first.
DATE_FOUND = DATE.replace(r"([-/])\d\d\1", r"([-/])\d\d\3")
CANDIDATES = (rf"(?<![\p{{L}}\p{{N}}_%+.-])(?:{EMAIL}"
              rf"|(?:{CARD}|{KEY}|{TOKEN}|{IBAN}|{IP6}|{IP}|{DATE_FOUND}|{SSN}|{PHONE})(?![\p{{L}}\p{{N}}_]|[.-]\d))")

NO_SYMBOL = r"[^\p{L}\p{N}]"

#: Days are counted from 1900-01-01 in eras of about 200 years (the first one ends on 2099-08-04).  A date stays in
#: its era, where its day is written as two digits of this radix.
DATE_RADIX = 270
ERA = DATE_RADIX ** 2
#: With slashes, the month is first unless that gives no date.
DATE_FORMATS = [("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), (".", "d.M.yyyy"), ("/", "yyyy/MM/dd"), ("/", "MM/dd/yyyy"),
                ("/", "dd/MM/yyyy"), ("/", "M/d/yyyy"), ("/", "d/M/yyyy")]


SHORT_NUMBER = r"(?<!\d)\d{1,2}(?!\d)"


def permuted(digits: Column, radices: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of the mixed-radix numbers of one kind and length.

    Each round shifts the digits at even or at odd places by amounts that only
    the key, the kind, the round and the digits at the other places determine.
    It can be undone, so no two numbers meet.
    """
    def one_round(state: Column, i: Column) -> Column:
        others = F.array_join(F.filter(state, lambda _, at: at % 2 != i % 2).cast("array<string>"), ",")

        def shifted(digit: Column, at: Column) -> Column:
            seed = F.concat_ws("|", F.lit(key), kind, F.size(state).cast("string"), i.cast("string"),
                               at.cast("string"), others)
            shift = F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("bigint")
            return F.when(at % 2 != i % 2, digit).otherwise(((digit + shift) % F.get(radices, at)).cast("int"))

        return F.transform(state, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, one_round)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_digit(digits: Column) -> Column:
    """The check digit that Luhn's rule puts after these digits."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, d)
                          .otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10


def _symbol_values(symbols: Column) -> Column:
    """'7f' as [7, 15]; letter case makes no difference.  Signs of large scripts count from behind all letters."""
    return F.transform(F.filter(F.split(symbols, ""), lambda c: c != ""),
                       lambda c: F.when(c.rlike("[a-zA-Z0-9]"), F.instr(F.lit(SYMBOLS), F.lower(c)) - 1)
                       .when(F.instr(F.lit(LETTERS), F.lower(c)) > 0, F.instr(F.lit(LETTERS), F.lower(c)) - 1)
                       .otherwise(F.ascii(c) + len(LETTERS)))


def _symbol(value: Column) -> Column:
    """The lower-case letter, digit or sign that has this value."""
    sign = F.decode(F.unhex(F.lpad(F.hex(value - len(LETTERS)), 8, "0")), "UTF-32")
    return (F.when(value < len(SYMBOLS), F.substring(F.lit(SYMBOLS), value + 1, F.lit(1)))
            .when(value < len(LETTERS), F.substring(F.lit(LETTERS), value + 1, F.lit(1))).otherwise(sign))


def _iban_rest(symbols: Column) -> Column:
    """An account number's remainder by 97, with its first four symbols moved to the end."""
    moved = F.concat(F.slice(symbols, F.lit(5), F.size(symbols)), F.slice(symbols, 1, 4))
    return F.aggregate(moved, F.lit(0), lambda rest, v: ((rest * F.when(v < 10, 10).otherwise(100) + v) % 97).cast("int"))


def _is_worded(value: Column) -> Column:
    return value.rlike(f"^(?:{WORDED_DATE})$")


def _month_names() -> Column:
    return F.split(F.lit(" ".join(MONTHS)), " ")


def _month_place(value: Column) -> Column:
    """Where the month named in a date is in the list of all months; a full stop after the day tells German names from English ones."""
    place = F.array_position(_month_names(), F.lower(F.regexp_extract(value, MONTH, 0))).cast("int") - 1
    return F.when(value.rlike(r"^\d{1,2}\. ") & (place < 12), place + 12).otherwise(place)


def _day(value: Column) -> Column:
    """Days from 1900-01-01 to a date in any of the formats; NULL if there is no such day."""
    dates = [F.when(value.contains(mark) & ~_is_worded(value), F.try_to_timestamp(value, F.lit(form)).cast("date"))
             for mark, form in DATE_FORMATS]
    month = _month_place(value) % 12 + 1
    worded = F.concat_ws("-", F.regexp_extract(value, r"\d{4}", 0), month.cast("string"), F.regexp_extract(value, SHORT_NUMBER, 0))
    dates.append(F.when(_is_worded(value), F.try_to_timestamp(worded, F.lit("yyyy-M-d")).cast("date")))
    return F.datediff(F.coalesce(*dates), F.lit("1900-01-01").cast("date"))


def _kind(value: Column, day: Column) -> Column:
    """What a candidate is, given the day that it may name; NULL if it is no valid value of any kind."""
    def is_a(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    digits = _only_digits(value)
    payload = _symbol_values(F.substring(digits, F.lit(1), F.length(digits) - 1))
    octets = F.split(value, r"\.").try_cast("array<int>")
    return (F.when(value.contains("@"), F.lit("email"))
            .when(is_a(IBAN), F.when(_iban_rest(_symbol_values(F.replace(value, F.lit(" "), F.lit("")))) == 1, F.lit("iban")))
            .when(is_a(TOKEN), F.when(value.rlike("[0-9]"), F.lit("token")))
            .when(is_a(IP6), F.when(value.rlike("[0-9]") & (F.size(F.split(value, ":+")) > 2), F.lit("ip6")))
            .when(is_a(IP), F.when(F.forall(octets, lambda o: o < 256), F.lit("ip")))
            .when(is_a(DATE), F.when(day.isNotNull(), F.lit("date")))
            .when(is_a(SSN), F.when(~value.rlike("^(?:000|666|9)|-00-|-0000$"), F.lit("ssn")))
            .when(is_a(CARD), F.when(_luhn_digit(payload) == F.right(digits, F.lit(1)).try_cast("int"), F.lit("card")))
            .when(is_a(KEY), F.when(value.rlike("[a-fA-F]") & value.rlike("[0-9]"), F.lit("key")))
            .when(is_a(PHONE), F.when(F.length(digits).between(8, 15), F.lit("phone"))))


def _numbered(value: Column, kind: Column, day: Column) -> Column:
    """The value as an array of (least, digit, radix): each written part is ``least + digit``.

    Radices leave valid values only: octets keep their length, security numbers
    skip unused areas, and a card's network or a phone's world zone stays.
    """
    def part(least: Column | int, number: Column, radix: Column | int) -> Column:
        least = F.lit(least).cast("int")
        return F.struct(least.alias("least"), (number - least).cast("int").alias("digit"),
                        F.lit(radix).cast("int").alias("radix"))

    digits = _only_digits(value)
    name = F.regexp_replace(F.substring_index(value, "@", 1), NO_SYMBOL, "")
    symbols = (F.when(kind == "email", name).when(kind == "key", value)
               .when(kind.isin("ip6", "token"), F.regexp_replace(value, NO_SYMBOL, ""))
               .when(kind == "iban", F.replace(value, F.lit(" "), F.lit("")))
               .when(kind == "card", F.substring(digits, F.lit(1), F.length(digits) - 1)).otherwise(digits))
    octets = F.transform(F.split(value, r"\."), lambda o: F.when(F.length(o) == 1, part(0, o.try_cast("int"), 10))
                         .when(F.length(o) == 2, part(10, o.try_cast("int"), 90))
                         .otherwise(part(100, o.try_cast("int"), 156)))
    area, group, serial = (F.get(F.split(value, "-").try_cast("array<int>"), F.lit(i)) for i in range(3))
    ssn = F.array(part(1, area - F.when(area > 666, 1).otherwise(0), 898), part(1, group, 99), part(1, serial, 9999))
    day = F.pmod(day, F.lit(ERA))
    mark = F.regexp_replace(F.regexp_extract(value, f"^(?:{TOKEN_MARKS})", 0), NO_SYMBOL, "")
    # How many symbols stay: a token's mark, a card's network, or a phone's world zone.
    stays = (F.when(kind == "token", F.length(mark)).when((kind == "phone") & value.startswith("00"), 3)
             .when((kind == "card") | (kind == "phone") & value.rlike(rf"^(?:\+|(?:{NATIONAL})$)"), 1).otherwise(0))
    starts, own = [len(SYMBOLS)], []
    for alphabet in ALPHABETS:
        own.append((starts[-1], len(alphabet)))
        starts.append(starts[-1] + len(alphabet))
    own += [(first + len(LETTERS), n) for first, n in SIGNS]

    def beyond_ascii(v: Column) -> Column:
        return reduce(lambda rest, a: F.when(v.between(a[0], a[0] + a[1] - 1), part(a[0], v, a[1])).otherwise(rest),
                      reversed(own), part(v, v, 1))

    return (F.when(kind == "ip", octets).when(kind == "ssn", ssn)
            .when(kind == "date", F.array(part(0, F.floor(day / DATE_RADIX), DATE_RADIX), part(0, day % DATE_RADIX, DATE_RADIX)))
            .otherwise(F.transform(_symbol_values(symbols), lambda v, at: F.when((at < stays) | (kind == "iban") & (at < 2), part(v, v, 1))
                                   .when((kind == "iban") & (at < 4), part(0, F.lit(0), 1))
                                   .when(kind.isin("key", "ip6"), part(0, v, 16))
                                   .when(v < 10, part(0, v, 10)).when(v < len(SYMBOLS), part(10, v, 26))
                                   .otherwise(beyond_ascii(v)))))


def _written(value: Column, kind: Column, day: Column, numbers: Column) -> Column:
    """The new numbers in the format of the old value."""
    symbols = F.concat(numbers, F.when(kind == "card", F.array(_luhn_digit(numbers))).otherwise(F.array().cast("array<int>")))
    check = 98 - _iban_rest(numbers)
    symbols = F.when(kind == "iban", F.concat(F.slice(numbers, 1, 2), F.array(F.floor(check / 10).cast("int"), check % 10),
                                              F.slice(numbers, F.lit(5), F.size(numbers)))).otherwise(symbols)
    end = F.when(kind == "email", F.instr(value, "@") - 1).otherwise(F.length(value))

    def character(old: Column, at: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), at), NO_SYMBOL, ""))
        new = _symbol(F.get(symbols, before))
        return F.when((at >= end) | old.rlike(NO_SYMBOL), old).when(old != F.lower(old), F.upper(new)).otherwise(new)

    era = F.floor(day / ERA).cast("int") * ERA
    date = F.date_add(F.lit("1900-01-01").cast("date"), era + F.get(numbers, F.lit(0)) * DATE_RADIX + F.get(numbers, F.lit(1)))
    place = _month_place(value)
    month = F.get(_month_names(), place - place % 12 + F.month(date) - 1)
    month = F.when(value.rlike(r"\p{Lu}"), F.initcap(month)).otherwise(month)
    worded = F.regexp_replace(value, F.lit(r"\d{4}"), F.lpad(F.year(date).cast("string"), 4, "0"))
    worded = F.regexp_replace(F.regexp_replace(worded, F.lit(SHORT_NUMBER), F.day(date).cast("string")), F.lit(MONTH), month)
    dates = [F.when(value.contains(mark) & F.try_to_timestamp(value, F.lit(form)).isNotNull(), F.date_format(date, form))
             for mark, form in DATE_FORMATS]
    dates.insert(0, F.when(_is_worded(value), worded))
    area, group, serial = (F.get(numbers, F.lit(i)) for i in range(3))
    area = area + F.when(area >= 666, 1).otherwise(0)
    return (F.when(kind == "ip", F.array_join(numbers.cast("array<string>"), "."))
            .when(kind == "ssn", F.format_string("%03d-%02d-%04d", area, group, serial))
            .when(kind == "date", F.coalesce(*dates))
            .when((kind == "key") & value.rlike("[A-F]"), F.upper(F.array_join(F.transform(numbers, _symbol), "")))
            .otherwise(F.array_join(F.transform(F.split(value, ""), character), "")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate; the candidate itself if it isn't valid."""
    # Each step is a lambda of its own, so what it finds is computed once and not again wherever it is used.
    days = F.transform(F.array(value), lambda v: F.struct(v.alias("value"), F.when(v.rlike(f"^(?:{DATE})$"), _day(v)).alias("day")))
    kinds = F.transform(days, lambda x: F.struct(x["value"], x["day"], _kind(x["value"], x["day"]).alias("kind")))
    parts = F.transform(kinds, lambda x: F.struct(x["value"], x["day"], x["kind"],
                                                  _numbered(x["value"], x["kind"], x["day"]).alias("parts")))

    def replaced(x: Column) -> Column:
        new = permuted(x["parts"]["digit"], x["parts"]["radix"], key, x["kind"])
        numbers = F.zip_with(x["parts"]["least"], new, lambda least, digit: least + digit)
        return F.get(F.transform(F.array(numbers), lambda n: _written(x["value"], x["kind"], x["day"], n)), F.lit(0))

    return F.get(F.transform(parts, lambda x: F.when(x["kind"].isNull(), x["value"]).otherwise(replaced(x))), F.lit(0))


def pseudonymised(text: Column, key: str) -> Column:
    """A text with every valid value replaced; NULL stays NULL."""
    found = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATES), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, CANDIDATES, -1)
    whole = F.array_join(F.zip_with(between, found, lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), whole).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` replaced.

    Values are linked under one ``key``; keep it secret, and use another one
    where texts must not be linked.  Rows stay as they are otherwise, repeated
    ones too; NULL and empty texts are unchanged.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))

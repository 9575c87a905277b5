"""Pseudonyms for personal data and secrets that keep each value's format.

E-mail addresses, phone and card numbers, social security numbers, IP addresses,
dates and credentials are found in whole texts and permuted within their own format by a
keyed Feistel network: digits stay digits, valid card numbers, dates and addresses stay
valid, and equal values get equal pseudonyms in every document, so records stay linked.
Different values of one format never share a pseudonym.  Long numbers with a wrong check
digit are no card numbers and stay as they are.  Secrets are replaced up to their end;
those over 1,024 characters or with characters outside ASCII become a keyed digest.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting that holds the key pseudonyms are made with.  Spark's logs hide settings named like this.
KEY_SETTING = "spark.erario.pseudonymSecret"
#: Longer secrets become a digest.
LONGEST_PERMUTED = 1024

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = r"[\p{L}\p{N}._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_HEX = r"(?=[A-Fa-f]{0,63}\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
#: Four digits in a row of such groups, unless a date, address or key starts with them.
_GROUP = rf"(?!(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d)|{_EMAIL}|{_HEX})\d{{4}}(?!\d)"
#: A signed web token: header, claims and signature.
_SIGNED = r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]*+"
#: A quoted value, or one up to the next white space, closing quote, tag or URL parameter.
_VALUE = r"""(?:"[^"\n]++"|'[^'\n]++'|["']?(?:[^\s"'<&]|["'](?=[^\s"'<&,;:.)}\]])|&(?!\w{1,40}=))++)"""
_SECRET = (
    rf"(?i:password|passwd|passphrase|pwd|api[_-]?key)[\"']? ?[=:] ?{_VALUE}"
    # After a colon, words without digits are prose: "the secret: patience".
    rf"|(?i:secret|token)[\"']? ?(?:=|:(?= ?[\"'])|:(?= ?[^\s\"'<&]{{0,1000}}\d)) ?{_VALUE}"
    r"|(?i:bearer) (?=\S{0,1000}\d)[A-Za-z0-9._~+/=-]{16,}+"
)
_BEFORE_SECRET = r"""^[A-Za-z_-]+["']? ?[=:]? ?["']?"""
_AFTER_SECRET = r"""["'.,;:)}\]]+$"""
#: What each kind of value looks like.  The first kind that fits a match names it.
KINDS = {
    "email": _EMAIL,
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?![\d.]*\d)",
    "date": r"(?:19|20)\d\d-[01]\d-[0-3]\d(?!\d)|[0-3]\d[./][01]\d[./](?:19|20)\d\d(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    # A row of more than four groups may hold cards anywhere; see _cut.
    "card": rf"\d{{13,19}}(?![\p{{L}}\p{{N}}])|\d{{4}}(?:(?: {_GROUP}){{3,}}+|(?:-{_GROUP}){{3,}}+)",
    "key": rf"AKIA[A-Z0-9]{{16}}(?![\p{{L}}\p{{N}}])|{_HEX}|{_SIGNED}",
    "secret": _SECRET,
}
#: A value starts where no letter or digit precedes it.
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"

_DIGITS = "0123456789"
_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "UPPER": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "mixed": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
_SYMBOLS = "!#$%&()*,:;?@[]^{|}"


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _shifted(half: str, other: str, turn: str, alphabet: str, key: str) -> str:
    """``half`` with each letter moved along the alphabet by a keyed hash of the other half."""
    # Each hash serves 32 letters.
    block = f"sha2(concat_ws('|', {key}, {turn}, length({half}), {other}, block), 512)"
    stream = f"array_join(transform(sequence(0, length({half}) div 32), block -> {block}), '')"
    return f"""aggregate(slice(sequence(0, length({half})), 2, length({half})), named_struct('out', '', 'stream', {stream}), (a, i) ->
        named_struct('out', concat(a.out, substr({alphabet}, cast((locate(substr({half}, i, 1), {alphabet}) - 1
            + conv(substr(a.stream, 4 * i - 3, 4), 16, 10)) % length({alphabet}) as int) + 1, 1)), 'stream', a.stream), a -> a.out)"""


def permuted(value: str, alphabet: str, key: str) -> str:
    """SQL for a keyed permutation of the strings over ``alphabet`` of one length."""
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('l', substr({value}, 1, cast(length({value}) div 2 as int)), 'r', substr({value}, cast(length({value}) div 2 as int) + 1)),
        (s, turn) -> if(turn % 2 = 0, named_struct('l', {_shifted('s.l', 's.r', 'turn', alphabet, key)}, 'r', s.r),
                                      named_struct('l', s.l, 'r', {_shifted('s.r', 's.l', 'turn', alphabet, key)})),
        s -> concat(s.l, s.r))"""


def permuted_number(value: str, rows: int, columns: int, key: str) -> str:
    """SQL for a keyed permutation of the whole numbers below ``rows * columns``."""
    move = lambda other: f"cast(conv(substr(sha2(concat_ws('|', {key}, turn, {other}), 256), 1, 12), 16, 10) as bigint)"
    return f"""aggregate(sequence(1, {ROUNDS}),
        named_struct('a', cast({value} as bigint) div {columns}L, 'b', cast({value} as bigint) % {columns}L),
        (s, turn) -> if(turn % 2 = 0, named_struct('a', (s.a + {move('s.b')}) % {rows}L, 'b', s.b),
                                      named_struct('a', s.a, 'b', (s.b + {move('s.a')}) % {columns}L)),
        s -> s.a * {columns}L + s.b)"""


def _in_place(value: str, kept: str, body: str) -> str:
    """``value`` with the characters outside ``kept`` left in place and the others replaced by those of ``body``."""
    return f"""aggregate(slice(sequence(0, length({value})), 2, length({value})), named_struct('out', '', 'n', 0), (a, i) ->
        if(substr({value}, i, 1) rlike {_text(kept)},
           named_struct('out', concat(a.out, substr({body}, a.n + 1, 1)), 'n', a.n + 1),
           named_struct('out', concat(a.out, substr({value}, i, 1)), 'n', a.n)), a -> a.out)"""


def _checksum(digits: str) -> str:
    """The Luhn sum of a digit string."""
    return f"""aggregate(sequence(1, length({digits})), 0, (a, i) -> int(a + if((length({digits}) - i) % 2 = 0,
        int(substr({digits}, i, 1)), (2 * int(substr({digits}, i, 1))) div 10 + (2 * int(substr({digits}, i, 1))) % 10))) % 10"""


def _bound(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _within(value: str, kept: str, alphabet: str, key: str) -> str:
    body = _bound(f"regexp_replace({value}, {_text('[^' + kept[1:])}, '')", "b", permuted("b", alphabet, key))
    return _bound(body, "p", _in_place(value, kept, "p"))


def _valid_card(value: str) -> str:
    return _bound(f"regexp_replace({value}, '[ -]', '')", "d", f"{_checksum('d')} = 0")


def _cut(m: str) -> str:
    """A match in pieces: in a row of groups of four digits, each valid card number is one piece."""
    piece = "substr({m}, 5 * g + 1, {n})"
    four, one = piece.format(m=m, n=19), piece.format(m=m, n=5)
    # Groups before s.next belong to the card found last.
    return f"""if({m} rlike '^[0-9]{{4}}([ -][0-9]{{4}}){{3}}', aggregate(sequence(0, length({m}) div 5),
        named_struct('out', cast(array() as array<string>), 'next', 0L), (s, g) -> case when g < s.next then s
            when length({four}) = 19 and {_valid_card(four)}
            then named_struct('out', concat(s.out, array({four}, substr({m}, 5 * g + 20, 1))), 'next', g + 4)
            else named_struct('out', concat(s.out, array({one})), 'next', g + 1) end, s -> s.out), array({m}))"""


def _card(m: str, key: str) -> str:
    payload = permuted("substr(d, 1, length(d) - 1)", _text(_DIGITS), key)
    # The last digit makes the checksum 0 again.
    last = f"(10 - int({_checksum('concat(q, 0)')})) % 10"
    digits = _bound(payload, "q", f"concat(q, {last})")
    return _bound(_bound(f"regexp_replace({m}, '[^0-9]', '')", "d", digits), "p", _in_place(m, "[0-9]", "p"))


def _date(m: str, key: str) -> str:
    """Dates from 1900 to 2099, 17 * 4297 days; text that is no date stays."""
    first = "date'1900-01-01'"
    form = f"if({m} like '____-%', 'yyyy-MM-dd', if({m} like '%/%', 'dd/MM/yyyy', 'dd.MM.yyyy'))"
    day = f"cast(try_to_timestamp({m}, f) as date)"
    moved = permuted_number("n", 17, 4297, key)
    return _bound(form, "f", _bound(f"datediff({day}, {first})", "n", f"if(n is null, {m}, date_format(date_add({first}, int({moved})), f))"))


def _ip(m: str, key: str) -> str:
    number = f"aggregate(split({m}, '[.]'), 0L, (a, o) -> a * 256L + cast(o as bigint))"
    moved = _bound(number, "n", permuted_number("n", 65536, 65536, key))
    return _bound(moved, "v", "concat_ws('.', shiftright(v, 24) & 255L, shiftright(v, 16) & 255L, shiftright(v, 8) & 255L, v & 255L)")


def _token(m: str, key: str) -> str:
    alphabet = f"""case when {m} rlike '^[0-9a-f]+$' then {_text(_ALPHABETS['hex'])} when {m} rlike '^[0-9A-F]+$' then {_text(_ALPHABETS['HEX'])}
        when {m} rlike '^[0-9A-Z ._%+~/=-]+$' then {_text(_ALPHABETS['UPPER'])} when {m} rlike '^[0-9a-z ._%+~/=-]+$' then {_text(_ALPHABETS['lower'])}
        else {_text(_ALPHABETS['mixed'])} end"""
    return _bound(alphabet, "abc", _within(m, "[0-9A-Za-z]", "abc", key))


def _secret(m: str, key: str) -> str:
    """Letters, digits and most symbols change; separators such as full stops stay in place."""
    symbols = "[0-9A-Za-z" + "".join("\\" + c for c in _SYMBOLS) + "]"
    return f"""case when length({m}) > {LONGEST_PERMUTED} or {m} rlike '[^ -~]' then sha2(concat_ws('|', {key}, {m}), 256)
        when {m} rlike {_text('[' + symbols[11:])} then {_within(m, symbols, _text(_ALPHABETS['mixed'] + _SYMBOLS), key)}
        else {_token(m, key)} end"""


def _kind(m: str) -> str:
    """The kind of a piece; null for a number that only looks like a card's."""
    valid = {"card": f" and {_valid_card(m)}"}
    cases = " ".join(f"when {m} rlike {_text('^(?:' + p + ')$')}{valid.get(k, '')} then '{k}'" for k, p in KINDS.items())
    return f"case {cases} end"


def _pseudonym(m: str, kind: str, key: str) -> str:
    email = _bound(f"substring_index({m}, '@', 1)", "u", f"concat({_token('u', key)}, substr({m}, length(u) + 1))")
    # The name of a secret, its quotes and the punctuation after it stay.
    start = f"regexp_extract({m}, {_text(_BEFORE_SECRET)}, 0)"
    value = f"regexp_replace(substr({m}, length(c) + 1), {_text(_AFTER_SECRET)}, '')"
    secret = _bound(start, "c", _bound(value, "u", f"concat(c, {_secret('u', key)}, substr({m}, length(c) + length(u) + 1))"))
    country = f"regexp_extract({m}, '^(?:[+][0-9]+[^0-9]|)', 0)"
    phone = _bound(country, "c", f"concat(c, {_bound(f'substr({m}, length(c) + 1)', 't', _within('t', '[0-9]', _text(_DIGITS), key))})")
    key_id = f"if({m} like 'AKIA%', concat('AKIA', {_bound(f'substr({m}, 5)', 'u', _within('u', '[0-9A-Z]', _text(_ALPHABETS['UPPER']), key))}), {_secret(m, key)})"
    ssn = _within(m, "[0-9]", _text(_DIGITS), key)
    return f"""case {kind} when 'email' then {email} when 'ip' then {_ip(m, key)} when 'date' then {_date(m, key)}
        when 'ssn' then {ssn} when 'phone' then {phone} when 'card' then {_card(m, key)}
        when 'key' then {key_id} when 'secret' then {secret} else {m} end"""


def session_key(spark: SparkSession) -> str:
    """The key that the session's setting holds, or a new random one.

    Pseudonyms made with a random key link values within one run only, and nobody can
    map them back.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced by its pseudonym.

    With ``found_col``, a column of that name lists the kinds of the values found, in
    text order.  Null texts stay null, texts without such values stay as they are, and
    a longer match wins over a shorter one that starts later.  Keep ``key`` secret:
    whoever has it can map pseudonyms back.  An empty key is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern, text = _text(ANY), f"`{text_col}`"
    columns = docs.columns
    # Names that no input column has.
    name = "found"
    while any(c.lower().startswith(name) for c in columns):
        name += "_"
    matches, kinds, key_sql = f"{name}m", f"{name}k", f"{name}p"
    # As the only value of a table, the key shows in no plan and no log.
    keys = docs.sparkSession.sql("VALUES (:key)", args={"key": key})
    out = docs.withColumn(key_sql, keys.scalar())
    out = out.withColumn(matches, F.expr(f"transform(regexp_extract_all({text}, {pattern}, 0), m -> {_cut('m')})"))
    out = out.withColumn(kinds, F.expr(f"transform({matches}, ms -> transform(ms, m -> {_kind('m')}))"))
    replaced = f"zip_with({matches}, {kinds}, (ms, ks) -> array_join(zip_with(ms, ks, (m, k) -> {_pseudonym('m', 'k', key_sql)}), ''))"
    joined = f"array_join(flatten(zip_with(split({text}, {pattern}, -1), {replaced}, (s, m) -> array(s, coalesce(m, '')))), '')"
    new_text = F.expr(f"if(size({matches}) > 0, {joined}, {text})").alias(text_col)
    kept = [new_text if c == text_col else F.col(f"`{c}`") for c in columns]
    return out.select(*kept, *([F.array_compact(F.flatten(kinds)).alias(found_col)] if found_col else []))

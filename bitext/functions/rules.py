"""Row rules of corpus preparation.

Each rule is a boolean Column that is **true when the row is rejected** and is
never null, so ``where(~rule)`` keeps exactly the good rows. Rules on cleaned
text (``is_empty`` .. ``non_latin``) run before deduplication; rules on
tokenized text (``is_incomplete`` .. ``has_long_token``) after tokenization.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitext.functions.ids import is_valid_did
from bitext.functions.text import split_tokens, token_count

# Preparation limits: characters per side, length ratio, tokens per side and
# characters per token.
MAX_CHARS = 1024
LEN_RATIO = 5
MAX_SRC_TOKENS = 511
MAX_ENG_TOKENS = 512
MAX_TOKEN_LEN = 64
# Substrings that mark a side as holding a link.
LINK_PATTERNS = ("http", "href", "HTTP")
# Marker put before text the tokenizer could not handle.
TOKERR_PREFIX = "<TOKERR>"
# Terms that disqualify a held-out row (a web site name that leaks into ids).
BLOCKED_TERMS = ("visitestonia",)
# Literal text that marks a broken held-out row.
NULL_MARKER = "NULL"


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_empty(src: Column, eng: Column) -> Column:
    """Either side is null or ''."""
    return (_s(src) == "") | (_s(eng) == "")


def is_copy(src: Column, eng: Column) -> Column:
    """The sides are equal, case-sensitively."""
    return _s(src) == _s(eng)


def too_long(src: Column, eng: Column, max_chars: int = MAX_CHARS) -> Column:
    """Either side has max_chars code points or more."""
    return F.greatest(F.length(_s(src)), F.length(_s(eng))) >= max_chars


def bad_ratio(src: Column, eng: Column, ratio: float = LEN_RATIO) -> Column:
    """The longer side exceeds ratio times the shorter; exactly ratio passes."""
    ls, le = F.length(_s(src)), F.length(_s(eng))
    return F.greatest(ls, le) > F.lit(ratio) * F.least(ls, le)


def has_link(src: Column, eng: Column, patterns: Sequence[str] = LINK_PATTERNS) -> Column:
    """Either side contains one of the link patterns (case-sensitive)."""
    out = F.lit(False)
    for p in patterns:
        out = out | _s(src).contains(p) | _s(eng).contains(p)
    return out


def non_latin(eng: Column, share: float = 0.25) -> Column:
    """Code points above U+00FF are at least `share` of the English length.

    An empty English side is rejected too (0 >= 0).
    """
    e = _s(eng)
    return F.regexp_count(e, F.lit(r"[^\x{00}-\x{FF}]")) >= F.lit(share) * F.length(e)


def is_incomplete(*cols: Column) -> Column:
    """Any of the columns is null or ''."""
    out = F.lit(False)
    for c in cols:
        out = out | (_s(c) == "")
    return out


def bad_did(did: Column) -> Column:
    """The id is null or does not have exactly five '-' parts."""
    return ~is_valid_did(did)


def tokenizer_failed(src: Column, eng: Column) -> Column:
    """Either side carries the tokenizer failure marker."""
    return _s(src).startswith(TOKERR_PREFIX) | _s(eng).startswith(TOKERR_PREFIX)


def too_many_tokens(src: Column, eng: Column, max_src: int = MAX_SRC_TOKENS,
                    max_eng: int = MAX_ENG_TOKENS) -> Column:
    """The source has more than max_src tokens or the English more than max_eng."""
    return (token_count(src) > max_src) | (token_count(eng) > max_eng)


def has_long_token(src: Column, eng: Column, max_len: int = MAX_TOKEN_LEN) -> Column:
    """Any whitespace token of either side is longer than max_len characters."""
    pattern = r"(?U)[^\s\x{1c}-\x{1f}]{%d,}" % (max_len + 1)
    return _s(src).rlike(pattern) | _s(eng).rlike(pattern)


def is_bare_url(src: Column, eng: Column) -> Column:
    """A side starts with 'http' and holds no space (older link rule)."""
    def bare(c: Column) -> Column:
        return _s(c).startswith("http") & ~_s(c).contains(" ")
    return bare(src) | bare(eng)


def has_link_residue(src: Column, eng: Column) -> Column:
    """Older pass over tokenized text: a side is empty, starts with the
    tokenizer failure marker, or contains 'http' or ' href'."""
    return (is_empty(src, eng) | tokenizer_failed(src, eng)
            | has_link(src, eng, ("http", " href")))


def is_blocked(cols: Sequence[Column], terms: Sequence[str] = BLOCKED_TERMS) -> Column:
    """A blocked term occurs, case-sensitively, in any of the columns."""
    out = F.lit(False)
    for c in cols:
        for t in terms:
            out = out | _s(c).contains(t)
    return out


def has_null_marker(cols: Sequence[Column]) -> Column:
    """The literal text 'NULL' occurs in any of the columns (not a SQL null)."""
    return is_blocked(cols, (NULL_MARKER,))


def clean_text_rules(src: Column, eng: Column) -> list[tuple[str, Column]]:
    """The rules on cleaned text, in the order preparation applies them."""
    return [
        ("empty", is_empty(src, eng)),
        ("copy", is_copy(src, eng)),
        ("too_long", too_long(src, eng)),
        ("ratio", bad_ratio(src, eng)),
        ("link", has_link(src, eng)),
        ("non_latin", non_latin(eng)),
    ]


def any_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    out = F.lit(False)
    for _, r in rules:
        out = out | r
    return out


def first_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule that rejects the row, or null."""
    out = None
    for name, r in rules:
        out = F.when(r, F.lit(name)) if out is None else out.when(r, F.lit(name))
    return out


def max_tokens_ok(tokens: Column, limit: int) -> Column:
    return F.size(tokens) <= limit


__all__ = [
    "is_empty", "is_copy", "too_long", "bad_ratio", "has_link", "non_latin", "is_incomplete",
    "bad_did", "tokenizer_failed", "too_many_tokens", "has_long_token", "is_bare_url",
    "has_link_residue", "is_blocked", "has_null_marker", "clean_text_rules", "any_rule",
    "first_rule", "split_tokens",
]

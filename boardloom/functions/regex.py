"""Regex dialect helpers for the skill taxonomy.

Taxonomy patterns are written in the common dialect where ``\\b`` and ``\\w``
see ASCII word characters, ``$`` is the end of the text, ``.`` matches any
character but a newline and ``\\s`` is space, tab, newline, form feed or
carriage return. Spark evaluates regular expressions with Java, whose
``\\b`` also treats accented letters as word characters, whose ``$`` matches
before a final line break and whose ``.`` rejects a carriage return.
``to_java`` rewrites a pattern so that Java gives the common answers.

``guard_literals`` finds, for each top-level alternative of a pattern, a
literal that every match of it must contain. A cheap ``contains`` test on
those literals skips the regex for most texts.
"""

from __future__ import annotations

import re

_W = "[A-Za-z0-9_]"
ASCII_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"
ASCII_NON_BOUNDARY = f"(?:(?<={_W})(?={_W})|(?<!{_W})(?!{_W}))"
_SPACE_CHARS = " \\t\\n\\f\\r"
_INLINE_FLAGS = re.compile(r"\(\?[a-zA-Z-]+[):]")


_WORD = re.compile(r"[A-Za-z0-9_]")
#: A whole escape, such as \\b, \\x2b, \\u00e9 or \\p{L}.
_ESCAPE = re.compile(r"\\(?:x\{[^}]*\}|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|[pP]\{[^}]*\}|[pP].|k<[^>]*>|0[0-7]{1,3}|[1-9][0-9]*|c.|.)",
                     re.S)
_LEADING_WORD = re.compile(r"\\b([A-Za-z0-9_][A-Za-z0-9_ ]*)")


def _literal_first(pattern: str) -> str | None:
    """``\\bword...`` as ``word...`` checked backwards, if the form allows.

    A boundary before a word character only says the character before is
    not one. Written after the literal as a bounded look-behind, the
    pattern starts with the literal, which Java scans for with a fast
    string search instead of trying every position.
    """
    m = _LEADING_WORD.match(pattern)
    if not m or _split_top_level(pattern) != [pattern]:
        return None
    run = m.group(1)
    rest = pattern[m.end():]
    # A quantifier would make the run's last character optional.
    if rest[:1] in ("?", "*", "{") and len(run) > 1:
        rest = run[-1] + rest
        run = run[:-1]
    elif rest[:1] in ("?", "*", "{", "+"):
        return None
    if len(run) < 2:
        return None
    return run + f"(?<!{_W}{run})" + rest


def to_java(pattern: str) -> str:
    """Rewrite a pattern so Java's engine follows the common dialect."""
    head = _literal_first(pattern)
    if head is not None:
        return "(?d)" + to_java(head)[4:]
    out: list[str] = []
    i, n = 0, len(pattern)
    in_class = 0
    after_word = False  # whether the item before is a plain letter, digit or underscore
    while i < n:
        ch = pattern[i]
        before_is_word, after_word = after_word, bool(_WORD.match(ch)) and not in_class
        if ch == "\\" and i + 1 < n:
            nxt, escape = pattern[i + 1], _ESCAPE.match(pattern, i).group()
            if nxt == "Q":
                end = pattern.find("\\E", i + 2)
                end = n if end < 0 else end + 2
                out.append(pattern[i:end])
                i = end
                continue
            if in_class:
                if nxt == "s":
                    out.append(_SPACE_CHARS)
                else:
                    out.append(escape)
            elif nxt == "b":
                after = pattern[i + 2:i + 3]
                if after and _WORD.match(after) and pattern[i + 3:i + 4] not in ("?", "*", "{"):
                    out.append(f"(?<!{_W})")
                elif before_is_word:
                    out.append(f"(?!{_W})")
                else:
                    out.append(ASCII_BOUNDARY)
            elif nxt == "B":
                out.append(ASCII_NON_BOUNDARY)
            elif nxt == "s":
                out.append(f"[{_SPACE_CHARS}]")
            elif nxt == "S":
                out.append(f"[^{_SPACE_CHARS}]")
            else:
                out.append(escape)
            i += len(escape)
            continue
        if ch == "&" and in_class:
            out.append("\\&")  # Java would take && for an intersection
            i += 1
            continue
        if ch == "[":
            if in_class == 0:
                out.append(ch)
                i += 1
                # A ']' right after '[' or '[^' is a literal member.
                if i < n and pattern[i] == "^":
                    out.append("^")
                    i += 1
                if i < n and pattern[i] == "]":
                    out.append("\\]")
                    i += 1
                in_class = 1
                continue
            out.append("\\[")  # Java would open a nested class
            i += 1
            continue
        elif ch == "]" and in_class:
            in_class = 0
        elif ch == "$" and not in_class:
            out.append("\\z")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "(?d)" + "".join(out)


def _split_top_level(pattern: str) -> list[str] | None:
    """Split on top-level ``|``; None if the pattern is unbalanced."""
    parts, depth, in_class, start, i = [], 0, 0, 0, 0
    n = len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = 0
        elif ch == "[":
            in_class = 1
            if i + 1 < n and pattern[i + 1] == "^":
                i += 1
            if i + 1 < n and pattern[i + 1] == "]":
                i += 1
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth < 0:
                return None
        elif ch == "|" and depth == 0:
            parts.append(pattern[start:i])
            start = i + 1
        i += 1
    if depth or in_class:
        return None
    parts.append(pattern[start:])
    return parts


def _skip_group(branch: str, i: int) -> int:
    depth, n = 0, len(branch)
    while i < n:
        ch = branch[i]
        if ch == "\\":
            i += 2
            continue
        if ch == "[":
            i = _skip_class(branch, i)
            continue
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return i + 1
        i += 1
    return n


def _skip_class(branch: str, i: int) -> int:
    n = len(branch)
    i += 1
    if i < n and branch[i] == "^":
        i += 1
    if i < n and branch[i] == "]":
        i += 1
    while i < n:
        if branch[i] == "]":
            return i + 1
        i += 2 if branch[i] == "\\" else 1
    return n


_LITERAL_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}
#: Escapes that stand for a place or a set of characters and end with their letter.
_SHORT_ESCAPES = set("bBdDsSwWAzZ")


def _branch_literal(branch: str) -> str:
    """Longest run of characters every match of ``branch`` must contain."""
    runs: list[str] = []
    current: list[str] = []

    def cut() -> None:
        if current:
            runs.append("".join(current))
            current.clear()

    i, n = 0, len(branch)
    while i < n:
        ch = branch[i]
        atom: str | None = None
        if ch == "\\" and i + 1 < n:
            nxt = branch[i + 1]
            if not nxt.isalnum():
                atom = nxt
            elif nxt in _LITERAL_ESCAPES:
                atom = _LITERAL_ESCAPES[nxt]
            elif nxt not in _SHORT_ESCAPES:
                return ""  # such as \x63 or \pL: what follows belongs to the escape
            i += 2
        elif ch == "[":
            i = _skip_class(branch, i)
        elif ch == "(":
            i = _skip_group(branch, i)
        elif ch in ".^$":
            i += 1
        elif ch in "?*+{":
            i += 1
        else:
            atom = ch
            i += 1
        # A quantifier after an atom makes it optional or repeatable.
        quantified = i < n and branch[i] in "?*+{"
        if quantified:
            if branch[i] == "{":
                close = branch.find("}", i)
                i = n if close < 0 else close + 1
            else:
                i += 1
            if i < n and branch[i] in "?+":
                i += 1
            cut()
            continue
        if atom is None:
            cut()
        else:
            current.append(atom)
    cut()
    return max(runs, key=len) if runs else ""


def guard_literals(pattern: str) -> list[str] | None:
    """Literals of which every match contains at least one; None if unknown."""
    if _INLINE_FLAGS.search(pattern):
        return None
    branches = _split_top_level(pattern)
    if not branches:
        return None
    literals = []
    for branch in branches:
        lit = _branch_literal(branch)
        if not lit:
            return None
        literals.append(lit)
    return sorted(set(literals))

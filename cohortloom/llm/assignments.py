"""Lexer that extracts assignments from source code, configuration and prose, with constant propagation.

The language of a document is unknown, and prose has unbalanced quotes, so the lexer restarts at
each candidate assignment target. The supported forms are:

    name = v    name := v    name: v    "name": v    name => v    env["name"] = v
    name: str = v    name string = v    name[] = v    a = name = v    a, name = u, v
    #define name v    ENV name v    --name v    define("name", v)
    <name>v</name>    name: NAME, value: v    scheme://user:v@host

The right-hand side is an indented block or a concatenation of quoted literals and unquoted tokens. An
unquoted token is a reference if that name was previously assigned, as is `$name`, `${name}` or `{name}`
inside a literal. For a config lookup with a default, the default is used as the value.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
STRING_TYPE_ANNOTATION = r"\[\w*+\] | [: \t][ \t]*+ (?:&|Optional\[|Final\[)? (?i:string|str|bytes) (?:[\]?]|[ ]\|[ ]None)?"
ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![A-Za-z0-9_.-])
    (?: ^[ \t]*+ (?P<names>{NAME}(?:,[ \t]*+{NAME})++) [ \t]++ :?= [ \t]++
      | (?P<directive>(?:\#define|ENV)[ \t]++ | --)? [.-]*+ (?P<name>{NAME})
        (?: (?:{STRING_TYPE_ANNOTATION}) [ \t]*+ =(?!=) [ \t]*+
          | (?:["']\]?)? [ \t]*+ (?: := | => | \+?=(?!=) | :(?!:|//) ) [ \t]*+
          | >(?=[^<>\s]++</)
          | ["'],[ \t]*+(?=["'][^"'\n]*+["']\))
          | (?(directive) [ \t]++(?!-) | (?!)) ) )""",
    re.VERBOSE | re.MULTILINE,
)
CHAINED_TARGET = re.compile(rf"({NAME})[ \t]++=[ \t]++")
# Matches a config lookup up to its default value. The only participating group captures the key.
KEY_LOOKUP = re.compile(
    rf"""[\w.]++ (?i:(?<=env)|(?<=get)|(?<=fetch)|(?<=property)) \(["']({NAME})["'],[ \t]*+ (?=["'])
    | (?: [\w.]++[(\[]["']({NAME})["'][)\]] | ({NAME}) ) [ \t]*+ (?:\|\||\?\?|or) [ \t]*+ (?=["'])
    | "?\$\{{(\w++):?-""",
    re.VERBOSE,
)
VALUE_PREFIX = re.compile(
    r"""(?: (?P<bracket>\() | (?:(?<==)|(?<==[ ])) \\?\r?\n ) \s*+ (?=[rbf]?["'])
    | (?:Bearer|Basic)[ \t]++ | """,
    re.VERBOSE,
)
VALUE_TERM = re.compile(
    r"""[rbfuRBFU@]{0,2} (?P<quote>(?P<triple>\"{3}|'{3})|["'`])
      (?P<quoted>(?: \\. | (?!(?P=quote))(?(triple)[^\\]|[^\\\n]) )*+) (?P=quote)
    | (?P<bare>\$\{\w++\}|[^\s"'`,;&<>()\[\]{}:=]++(?:={1,2}+(?![\w"']))?+)(?![(\[:=])""",
    re.VERBOSE,
)
# A block ends before the first line containing an operator, so embedded scripts are lexed separately.
PLAIN_LINE = r"[^\r\n:=]++=*+(?![^\r\n])"
YAML_BLOCK_SCALAR = re.compile(
    rf"[|>][+-]?[ \t]*+\r?\n([ \t]++)(?P<lines>{PLAIN_LINE}(?:\r?\n\1{PLAIN_LINE})*+)"
)
CONCAT_OPERATOR = re.compile(r"[ \t]*+[+.]\s*+")
IMPLICIT_CONCAT = re.compile(
    r"""(?<=["'])(?:[ \t]++|\\\r?\n|\r?\n[ \t]++\+)++(?=[rbf]?["'])"""
)
BRACKETED_CONCAT = re.compile(r"""\s*+(?:\+\s*+|(?=[rbf]?["']))""")
COMMA = re.compile(r",[ \t]*+")
RECEIVER_PREFIX = re.compile(r"^(?:self|this|cls)\.")
INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
OPERATORS = ("=", ":", ">", ")", "--", "#define", "ENV")

# Keys whose value names the setting assigned by a subsequent `value` key.
NAME_KEYS = frozenset({"name", "key"})


@dataclass(eq=False)
class Value:
    """The right-hand side of an assignment: its literal spans and references to earlier values."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    references: list["Value"] = field(default_factory=list)


def assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield (name, value) pairs, each after the values it references. Later assignments shadow earlier ones."""
    if any(operator in text for operator in OPERATORS):
        yield from _Lexer(text).assignments()


class _Lexer:
    """Single-pass lexer that tracks the latest value assigned to each name."""

    def __init__(self, text: str) -> None:
        self._text = text
        self._position = 0
        self._constants: dict[str, Value] = {}
        self._announced: str | None = None

    def assignments(self) -> Iterator[tuple[str, Value]]:
        while target := ASSIGNMENT_TARGET.search(self._text, self._position):
            self._position = target.end()
            if target["names"]:
                yield from self._unpacked(COMMA.split(target["names"]))
            else:
                yield from self._assigned(target["name"], appends="+=" in target[0])
        for url_match in URL_PASSWORD.finditer(self._text):
            yield "password", self._literal(url_match, 1)

    def _take(self, pattern: re.Pattern) -> re.Match | None:
        if match := pattern.match(self._text, self._position):
            self._position = match.end()
        return match

    def _known(self, *names: str) -> list[Value]:
        return [
            value
            for name in names
            if (value := self._constants.get(RECEIVER_PREFIX.sub("", name)))
        ]

    def _bound(self, name: str, value: Value) -> tuple[str, Value]:
        self._constants[RECEIVER_PREFIX.sub("", name)] = value
        return name, value

    def _assigned(self, name: str, appends: bool) -> list[tuple[str, Value]]:
        """Parse a value and pair it with the target, any chained targets and any lookup key it is the default for."""
        if name.lower() == "value" and self._announced:
            name = self._announced
        targets = [name]
        while chained := self._take(CHAINED_TARGET):
            targets.append(chained[1])
        lookup_keys = (
            [lookup[lookup.lastindex]] if (lookup := self._take(KEY_LOOKUP)) else []
        )
        value = self._right_side()
        value.references += self._known(*lookup_keys, *([name] if appends else []))
        is_name_key = name.lower() in NAME_KEYS and value.literals
        self._announced = self._text[slice(*value.literals[0])] if is_name_key else None
        return [
            *(self._bound(target, value) for target in targets),
            *((key, value) for key in lookup_keys),
        ]

    def _unpacked(self, names: list[str]) -> list[tuple[str, Value]]:
        """Parse tuple unpacking, pairing from the right so that a single value binds to the last name."""
        values = [self._right_side()]
        while (
            len(values) < len(names)
            and self._take(COMMA)
            and not CHAINED_TARGET.match(self._text, self._position)
        ):
            values.append(self._right_side())
        return list(map(self._bound, names[-len(values) :], values))

    def _right_side(self) -> Value:
        """Parse the value at the current position. Calls and subscripts are not treated as constants."""
        if block := self._take(YAML_BLOCK_SCALAR):
            return self._literal(block, "lines")
        separators = (
            (BRACKETED_CONCAT,)
            if self._take(VALUE_PREFIX)["bracket"]
            else (CONCAT_OPERATOR, IMPLICIT_CONCAT)
        )
        value = Value()
        term_start = self._position
        is_first = True
        while term := VALUE_TERM.match(self._text, term_start):
            if term["bare"] and (resolved := self._known(term["bare"])):
                value.references += resolved
            elif term["bare"] and not is_first and not term["bare"].startswith("$"):
                break
            else:
                term_value = self._literal(term, "quoted" if term["quote"] else "bare")
                value.literals += term_value.literals
                value.references += term_value.references
            self._position, is_first = term.end(), False
            if not (
                sep_match := next(
                    filter(
                        None, (sep.match(self._text, term.end()) for sep in separators)
                    ),
                    None,
                )
            ):
                break
            term_start = sep_match.end()
        return value

    def _literal(self, match: re.Match, group: int | str) -> Value:
        """Build a `Value` from a literal, omitting its span if it contains only interpolations."""
        names = [
            braced or unbraced
            for braced, unbraced in INTERPOLATION.findall(match[group])
        ]
        return Value(
            [match.span(group)] if INTERPOLATION.sub("", match[group]) else [],
            self._known(*names),
        )

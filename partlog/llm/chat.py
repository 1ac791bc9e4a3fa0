"""Chat templates compiled to Python closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in xs %}``, ``{% if %} / {% elif %} / {% else %}``
and ``{% generation %}``, each closed by ``{% end... %}``.  Expressions have names, attributes, string literals,
``==``, ``!=``, ``not``, ``and``, ``or``, ``+`` and the filters below.  There are no calls and no other access to Python, so
a template can only arrange what it is given.  It is parsed once into a tree, constant parts are folded, and each
node becomes a closure.  What is written inside ``generation`` is what a model should learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Turns between control strings; texts cannot contain one, because ``escape`` parts ``<`` and ``|``.
TURNS = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|im_end|>{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Puts one more backslash between ``<`` and ``|``, so that no control string is left and nothing is lost."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

Node = tuple
Scope = dict[str, Any]


class TemplateError(ValueError):
    """A template that cannot be compiled."""


class _Expression:
    """Recursive descent over one expression: or, and, not, comparison, +, filters, operand."""

    def __init__(self, source: str):
        self.tokens = re.findall(r"'[^']*'|\"[^\"]*\"|[A-Za-z_]\w*|==|!=|\S", source)
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r} in {source!r}")
        self.tree = tree

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def either(self) -> Node:
        left = self.both()
        while self.take("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> Node:
        left = self.negated()
        while self.take("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        left = self.added()
        sign = self.take("==", "!=")
        return (sign, left, self.added()) if sign else left

    def added(self) -> Node:
        left = self.filtered()
        while self.take("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> Node:
        left = self.operand()
        while self.take("|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            left = ("filter", name, left)
        return left

    def operand(self) -> Node:
        token = self.tokens.pop(0) if self.tokens else ""
        if token == "(":
            inner = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return inner
        if token[:1] in ("'", '"') and len(token) > 1:
            return ("constant", token[1:-1])
        if not re.fullmatch(r"[A-Za-z_]\w*", token):
            raise TemplateError(f"unexpected {token!r}")
        node: Node = ("name", token)
        while self.take("."):
            node = ("field", node, self.tokens.pop(0) if self.tokens else "")
        return node


def parse(template: str) -> list[Node]:
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL)

    def block(*ends: str) -> tuple[list[Node], str]:
        nodes: list[Node] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("write", _Expression(part[2:-2]).tree))
            elif not part.startswith("{%"):
                nodes.append(("write", ("constant", part)))
            else:
                tag = part[2:-2].strip()
                word = tag.split(None, 1)[0] if tag else ""
                if word in ends:
                    return nodes, tag
                if word == "generation":
                    nodes.append(("generation", block("endgeneration")[0]))
                elif word == "for" and (m := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", tag, re.DOTALL)):
                    nodes.append(("for", m[1], _Expression(m[2]).tree, block("endfor")[0]))
                elif word == "if":
                    nodes.append(condition(tag[2:]))
                else:
                    raise TemplateError(f"unexpected block {tag!r}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return nodes, ""

    def condition(test: str) -> Node:
        then, end = block("endif", "else", "elif")
        if end.startswith("elif"):
            return ("if", _Expression(test).tree, then, [condition(end[4:])])
        return ("if", _Expression(test).tree, then, block("endif")[0] if end == "else" else [])

    return block()[0]


def _value(node: Node) -> Callable[[Scope], Any]:
    """The closure of an expression; a missing name or field is empty text."""
    kind, *of = node
    if kind == "constant":
        return lambda scope, value=of[0]: value
    if kind == "name":
        return lambda scope, name=of[0]: scope.get(name, "")
    if kind == "filter":
        change, inner = FILTERS[of[0]], _value(of[1])
        return lambda scope: change(inner(scope))
    if kind == "field":
        inner, name = _value(of[0]), of[1]
        return lambda scope: value.get(name, "") if isinstance(value := inner(scope), dict) else ""
    if kind == "not":
        inner = _value(of[0])
        return lambda scope: not inner(scope)
    left, right = map(_value, of)
    return {
        "or": lambda scope: left(scope) or right(scope),
        "and": lambda scope: left(scope) and right(scope),
        "==": lambda scope: left(scope) == right(scope),
        "!=": lambda scope: left(scope) != right(scope),
        "+": lambda scope: left(scope) + right(scope),
    }[kind]


def _constant(node: Node) -> bool:
    return node[0] == "constant" or node[0] not in ("name", "field") and all(_constant(x) for x in node[1:] if isinstance(x, tuple))


def fold(nodes: list[Node]) -> list[Node]:
    """The same template with constant expressions worked out, decided branches chosen and neighbouring text joined."""
    out: list[Node] = []
    for node in nodes:
        kind, *of = node
        if kind == "if" and _constant(of[0]):
            out += fold(of[1] if _value(of[0])({}) else of[2])
        elif kind == "if":
            out.append(("if", of[0], fold(of[1]), fold(of[2])))
        elif kind == "for":
            out.append(("for", of[0], of[1], fold(of[2])))
        elif kind == "generation":
            out.append(("generation", fold(of[0])))
        else:
            out.append(("write", ("constant", str(_value(of[0])({}))) if _constant(of[0]) else of[0]))
        if len(out) > 1 and all(x[0] == "write" and x[1][0] == "constant" for x in out[-2:]):
            last = out.pop()
            out[-1] = ("write", ("constant", out[-1][1][1] + last[1][1]))
    return out


class _Page:
    """Written text, and the [start, end) of what was written inside ``generation``."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[list[int]] = []


def _writer(nodes: list[Node]) -> Callable[[Scope, _Page], None]:
    steps = [_step(node) for node in nodes]

    def write(scope: Scope, page: _Page) -> None:
        for step in steps:
            step(scope, page)

    return write


def _step(node: Node) -> Callable[[Scope, _Page], None]:
    kind, *of = node
    if kind == "write":
        value = _value(of[0])

        def step(scope: Scope, page: _Page) -> None:
            page.parts.append(text := str(value(scope)))
            page.length += len(text)
    elif kind == "if":
        test, then, other = _value(of[0]), _writer(of[1]), _writer(of[2])

        def step(scope: Scope, page: _Page) -> None:
            (then if test(scope) else other)(scope, page)
    elif kind == "for":
        name, each, body = of[0], _value(of[1]), _writer(of[2])

        def step(scope: Scope, page: _Page) -> None:
            for item in each(scope):
                body({**scope, name: item}, page)
    else:
        inner = _writer(of[0])

        def step(scope: Scope, page: _Page) -> None:
            start = page.length
            inner(scope, page)
            page.learned.append([start, page.length])
    return step


def compile_template(template: str) -> Callable[[list[dict[str, str]]], tuple[str, list[list[int]]]]:
    """A function from messages to their text and the spans of it, in code points, that a model should learn."""
    write = _writer(fold(parse(template)))

    def render(messages: list[dict[str, str]]) -> tuple[str, list[list[int]]]:
        page = _Page()
        write({"messages": messages}, page)
        return "".join(page.parts), page.learned

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation formatted with ``TURNS``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(rows: DataFrame, template: str = TURNS, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``learned`` (spans of code points under the loss mask).

    ``rows`` has one message per row, with ``turn``, ``role`` and ``text``.  Messages come by turn, null turns first, and
    equal turns by role and text; repeated rows stay repeated.  A null role or text is empty, a null id is a
    conversation like any other, and other columns are ignored.
    """
    message = F.struct(F.col("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    talks = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    schema = StructType([talks.schema[conversation], StructField("formatted", StringType()), StructField("learned", ArrayType(ArrayType(LongType())))])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            texts, learned = zip(*(write(m) for m in batch.column("messages").to_pylist())) if batch.num_rows else ((), ())
            columns = [batch.column(conversation), pa.array(texts, pa.string()), pa.array(learned, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return talks.mapInArrow(render, schema)

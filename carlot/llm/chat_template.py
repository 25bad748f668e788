"""A small, sandboxed template language for conversations, compiled to closures.

Templates hold text, ``{{ expression }}``, ``{% if %}``/``{% else %}``/``{% endif %}``,
``{% for m in messages %}``/``{% endfor %}`` and ``{% generation %}``/``{% endgeneration %}``
around what a model should learn to write. Expressions are strings, fields such
as ``m.role``, ``loop.first`` and ``loop.last``, comparisons, ``and``, ``or``,
``not``, ``+`` and filters such as ``m.text | escape``; nothing else can be
reached. Constant parts are worked out once, at compile time.

A compiled template takes the messages one by one and yields pieces of text as
it goes, so a conversation of any length needs memory for one message.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: A piece of output, and whether it lies between generation markers.
Piece = tuple[str, bool]
Scope = dict[str, Any]


class TemplateError(ValueError):
    """The template is malformed or uses something it may not."""


class Value:
    """A compiled expression: a closure over the scope, or a constant if it needs none."""

    def __init__(self, of: Callable[[Scope], Any], *parts: "Value"):
        self.constant = bool(parts) and all(p.constant for p in parts)
        if self.constant:
            result = of({})
            self.of = lambda scope: result
        else:
            self.of = of

    @classmethod
    def fixed(cls, value: Any) -> "Value":
        made = cls(lambda scope: value)
        made.constant = True
        return made


def _expression(node: ast.AST, filters: dict[str, Callable[[str], str]]) -> Value:
    def inner(child: ast.AST) -> Value:
        return _expression(child, filters)

    match node:
        case ast.Constant(value=str() | bool() | None as value):
            return Value.fixed(value)
        case ast.Name(id=name):
            return Value(lambda scope: scope[name])
        case ast.Attribute(value=ast.Name(id=name), attr=field):
            return Value(lambda scope: scope[name][field])
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            a, b, equal = inner(left), inner(right), isinstance(op, ast.Eq)
            return Value(lambda scope: (a.of(scope) == b.of(scope)) is equal, a, b)
        case ast.BoolOp(op=op, values=values):
            parts, join = [inner(v) for v in values], all if isinstance(op, ast.And) else any
            return Value(lambda scope: join(p.of(scope) for p in parts), *parts)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            part = inner(operand)
            return Value(lambda scope: not part.of(scope), part)
        case ast.BinOp(op=ast.Add(), left=left, right=right):
            a, b = inner(left), inner(right)
            return Value(lambda scope: a.of(scope) + b.of(scope), a, b)
        case ast.BinOp(op=ast.BitOr(), left=left, right=ast.Name(id=name)) if name in filters:
            part, apply = inner(left), filters[name]
            return Value(lambda scope: apply(part.of(scope)), part)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


Block = Callable[[Scope], Iterator[Piece]]


class _Compiler:
    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.parts = [p for p in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL) if p]
        self.filters = filters

    def value(self, source: str) -> Value:
        try:
            return _expression(ast.parse(source.strip(), mode="eval").body, self.filters)
        except SyntaxError as error:
            raise TemplateError(f"cannot read expression: {source}") from error

    def block(self, *ends: str) -> tuple[list[str | Block], str]:
        """Strings and closures up to one of the tags ``ends``, and that tag; neighbouring strings are joined."""
        out: list[str | Block] = []
        while self.parts:
            part = self.parts.pop(0)
            if part.startswith("{{"):
                found = [self.output(self.value(part[2:-2]))]
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                if tag in ends:
                    return out, tag
                found = self.statement(tag)
            else:
                found = [part]
            for item in found:
                if isinstance(item, str) and out and isinstance(out[-1], str):
                    out[-1] += item
                else:
                    out.append(item)
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return out, ""

    def output(self, value: Value) -> str | Block:
        if value.constant:
            return str(value.of({}))
        return lambda scope: iter([(str(value.of(scope)), False)])

    def statement(self, tag: str) -> list[str | Block]:
        if tag == "generation":
            body = _sequence(self.block("endgeneration")[0])
            return [lambda scope: ((text, True) for text, _ in body(scope))]
        if tag.startswith("if "):
            test = self.value(tag[3:])
            then, end = self.block("else", "endif")
            other = self.block("endif")[0] if end == "else" else []
            if test.constant:
                return then if test.of({}) else other
            yes, no = _sequence(then), _sequence(other)
            return [lambda scope: yes(scope) if test.of(scope) else no(scope)]
        if loop := re.fullmatch(r"for (\w+) in messages", tag):
            return [_loop(loop[1], _sequence(self.block("endfor")[0]))]
        raise TemplateError(f"unknown tag: {tag}")


def _sequence(items: list[str | Block]) -> Block:
    def run(scope: Scope) -> Iterator[Piece]:
        for item in items:
            if isinstance(item, str):
                yield item, False
            else:
                yield from item(scope)

    return run


def _loop(name: str, body: Block) -> Block:
    def run(scope: Scope) -> Iterator[Piece]:
        messages, first = iter(scope["messages"]), True
        message = next(messages, None)
        while message is not None:
            following = next(messages, None)
            yield from body(scope | {name: message, "loop": {"first": first, "last": following is None}})
            message, first = following, False

    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces. Messages can be looped over once."""
    whole = _sequence(_Compiler(source, filters).block()[0])
    return lambda messages: whole({"messages": iter(messages)})

"""Chat template compiler: parse to a syntax tree, fold constants, and compile to closures.

A template has a prefix, one loop `{% for message in messages %}...{% endfor %}`, and a suffix.

    {{ value }}                                   outputs a value
    {% if a %} {% elif b %} {% else %} {% endif %}   selects a branch
    {% generation %} ... {% endgeneration %}         marks text that contributes to the loss
    {# comment #}                                 is ignored; a `-` in any delimiter strips whitespace

Values are literals, compile-time constants, `message.role`, `message.text` and the
`LOOP_FIELDS` of `loop`, combined with + - %, comparisons, `and`, `or`, `not`, `a if b else c` and
the `FUNCTIONS`. Nothing else is accepted and `eval` is never used, so a template cannot access
Python objects, and its cost is bounded by template length times turn length. Turns render
independently of each other, so any slice of a conversation can be rendered on its own.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

LOOP_FIELDS = ("index0", "index", "first", "last", "length")
FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda dividend, divisor: operator.index(dividend) % divisor,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
}
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_LOOP = re.compile(r"(\w+)\s+in\s+messages")


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported operation."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order, recorded as a loss span if `generated` is set."""

    parts: tuple[Node, ...]
    generated: bool = False


Node = Constant | Field | Apply | Conditional | Block


@dataclass
class _Output:
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class ChatTemplate:
    """A compiled template. `trees` holds the constant-folded prefix, loop body and suffix."""

    def __init__(
        self, source: str, constants: Mapping[str, str | int | bool] | None = None
    ):
        self.trees = [fold(tree) for tree in parse(source, constants or {})]
        self._opening, self._turn, self._closing = map(_compile_writer, self.trees)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_turn: int = 0,
        total_turns: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the text and its loss spans as code point offsets.

        `turns` may be a slice, starting at `first_turn`, of a conversation of `total_turns` turns.
        """
        total_turns = len(turns) if total_turns is None else total_turns
        output = _Output()
        if first_turn == 0:
            self._opening({}, output)
        for index, (role, text) in enumerate(turns, first_turn):
            loop_vars = zip(
                LOOP_FIELDS,
                (index, index + 1, index == 0, index == total_turns - 1, total_turns),
            )
            self._turn(dict(loop_vars, role=role, text=text), output)
        if first_turn + len(turns) == total_turns:
            self._closing({}, output)
        return "".join(output.pieces), output.spans


def parse(source: str, constants: Mapping[str, Any]) -> tuple[Block, Block, Block]:
    """Parse a template into syntax trees for its prefix, loop body and suffix."""
    scope = {name: Constant(value) for name, value in constants.items()}
    scope |= {"true": Constant(True), "false": Constant(False)}
    tokens = _tokens(source)
    prefix, _, loop_header = _parse_block(tokens, scope, "for")
    if not (loop_match := _LOOP.fullmatch(loop_header)):
        raise TemplateError(
            f"A template can only loop over messages, not: for {loop_header}"
        )
    fields = {f"{loop_match[1]}.{name}": Field(name) for name in ("role", "text")}
    fields |= {f"loop.{name}": Field(name) for name in LOOP_FIELDS}
    return (
        prefix,
        _parse_block(tokens, scope | fields, "endfor")[0],
        _parse_block(tokens, scope, "<end>")[0],
    )


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches, and merge adjacent literals."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _call(function, [argument.value for argument in arguments])
                )
            return Apply(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Block(parts, generated):
            merged: list[Node] = []
            for part in map(fold, parts):
                is_plain_block = isinstance(part, Block) and not part.generated
                for child in part.parts if is_plain_block else [part]:
                    if (
                        isinstance(child, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        child = Constant(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return Block(tuple(merged), generated)
    return node


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize a template into (kind, content) pairs. A statement's kind is its keyword."""
    segments = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A bracket is not closed in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "<text>", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].strip("-").strip()
        if tag.startswith("{{"):
            yield "<value>", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "<end>", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node], *terminators: str
) -> tuple[Block, str, str]:
    """Parse up to a token whose kind is in `terminators`, returning the block and that token."""
    parts: list[Node] = []
    while (token := next(tokens))[0] not in terminators:
        match token:
            case "<text>", text:
                parts += [Constant(text)] if text else []
            case "<value>", expression:
                parts.append(_parse_expression(expression, scope))
            case "if", test:
                parts.append(_parse_conditional(test, tokens, scope))
            case "generation", "":
                parts.append(
                    Block(_parse_block(tokens, scope, "endgeneration")[0].parts, True)
                )
            case kind, _:
                raise TemplateError(
                    f"Expected {' or '.join(terminators)} but found {kind}"
                )
    return Block(tuple(parts)), *token


def _parse_conditional(
    test: str, tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node]
) -> Conditional:
    then, kind, content = _parse_block(tokens, scope, "elif", "else", "endif")
    if kind == "elif":
        otherwise = _parse_conditional(content, tokens, scope)
    else:
        otherwise = (
            _parse_block(tokens, scope, "endif")[0] if kind == "else" else Block(())
        )
    return Conditional(_parse_expression(test, scope), then, otherwise)


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
                return scope[ast.unparse(node)]
            case ast.List(items) | ast.Tuple(items):
                return Apply(lambda *values: values, tuple(map(convert, items)))
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return Apply(FUNCTIONS[name], (convert(argument),))
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Apply(_OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return Apply(_OPERATORS[type(op)], (convert(a), convert(b)))
            case ast.BoolOp(op, [first, *others]):
                rest = convert(ast.BoolOp(op, others) if others[1:] else others[0])
                if isinstance(op, ast.And):
                    return Conditional(
                        convert(first), Apply(bool, (rest,)), Constant(False)
                    )
                return Conditional(convert(first), Constant(True), Apply(bool, (rest,)))
            case ast.IfExp(test, then, otherwise):
                return Conditional(convert(test), convert(then), convert(otherwise))
        raise TemplateError(f"Not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(f"({source or '?'})", mode="eval").body)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(f"Not an expression: {source}") from error


def _call(function: Callable, args: Sequence[Any]) -> Any:
    try:
        return function(*args)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"An operation does not fit its values: {error}") from error


def _compile_evaluator(node: Node) -> Callable[[dict], Any]:
    """Compile an expression to a closure that evaluates it for one turn."""
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            evaluators = [_compile_evaluator(argument) for argument in arguments]
            return lambda turn: _call(
                function, [evaluate(turn) for evaluate in evaluators]
            )
    test, then, otherwise = map(
        _compile_evaluator, (node.test, node.then, node.otherwise)
    )
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_writer(node: Node) -> Callable[[dict, _Output], None]:
    """Compile a node to a closure that appends its rendered text for one turn to the output."""
    if isinstance(node, Conditional):
        test = _compile_evaluator(node.test)
        then = _compile_writer(node.then)
        otherwise = _compile_writer(node.otherwise)
        return lambda turn, output: (then if test(turn) else otherwise)(turn, output)

    if isinstance(node, Block):
        writers = [_compile_writer(part) for part in node.parts]

        def write_block(turn: dict, output: _Output) -> None:
            start = output.length
            n_prior_spans = len(output.spans)
            for write in writers:
                write(turn, output)
            if node.generated and output.length > start:
                output.spans[n_prior_spans:] = [(start, output.length)]

        return write_block

    evaluate = _compile_evaluator(node)

    def write_value(turn: dict, output: _Output) -> None:
        output.pieces.append(text := str(evaluate(turn)))
        output.length += len(text)

    return write_value

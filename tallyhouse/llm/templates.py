"""Chat template compiler: parses source to a syntax tree, folds constants and builds one Python closure per node.

A template is text with ``{{ expression }}``, ``{# comment #}`` and the blocks ``{% if %}``, ``{% elif %}``,
``{% else %}`` and ``{% generation %}``, plus exactly one ``{% for message in messages %}`` loop. A dash inside a tag
delimiter strips the whitespace on that side. The output of a ``generation`` block is marked for the training loss.

Expressions use Python syntax, restricted to literals, the names in ``TURN_FIELDS``, constants passed to the compiler,
and the ``OPERATIONS`` below. Template code is never passed to ``eval`` and cannot access object attributes.
There is no assignment, repetition or nested loop, so rendering time is linear in the input, and a turn renders
identically in any task.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

# Variables available inside the template's loop.
TURN_FIELDS = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.first",
    "loop.last",
    "loop.length",
)

OPERATIONS: dict[object, Callable] = {
    ast.Add: operator.add,
    ast.Mod: lambda left, right: int(left) % int(right),
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.Gt: operator.gt,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
    ast.Not: operator.not_,
    ast.Tuple: lambda *items: items,
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
}

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


@dataclass(frozen=True)
class Node:
    """A syntax tree node: an expression (constant, field, apply, choose) or statement (write, if, generation, all)."""

    kind: str
    value: object = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderBuffer:
    """The text rendered so far, and the start and end offsets, in code points, of each generation block's output."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Mapping[str, object], RenderBuffer], None]


def compile_template(source: str, constants: Mapping[str, object]) -> list[Renderer]:
    """Compile a template into three renderers: the prefix before the loop, one turn, and the suffix after the loop."""
    return [_compile_node(fold_constants(tree)) for tree in parse(source, constants)]


def parse(source: str, constants: Mapping[str, object]) -> list[Node]:
    """Parse a template into syntax trees for the prefix, the loop body and the suffix."""
    tokens = _tokenize(source)
    global_scope = {name: Node("constant", value) for name, value in constants.items()}
    prefix, for_token = _parse_block(tokens, global_scope, "for")
    if for_token[1].split() != ["message", "in", "messages"]:
        raise TemplateError("The only loop is {% for message in messages %}.")
    loop_body, _ = _parse_block(
        tokens,
        global_scope | {name: Node("field", name) for name in TURN_FIELDS},
        "endfor",
    )
    return [prefix, loop_body, _parse_block(tokens, global_scope, "the end")[0]]


def fold_constants(node: Node) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text."""
    if (
        node.kind in ("if", "choose")
        and (condition := fold_constants(node.children[0])).kind == "constant"
    ):
        return fold_constants(node.children[1 if condition.value else 2])
    children = [fold_constants(child) for child in node.children]
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        try:
            return Node("constant", node.value(*(child.value for child in children)))
        except (ArithmeticError, TypeError, ValueError) as error:
            raise TemplateError(
                f"An expression can never be evaluated: {error}"
            ) from error
    if node.kind == "all":
        flattened = [
            stmt
            for child in children
            for stmt in (child.children if child.kind == "all" else [child])
        ]
        children = []
        for stmt in flattened:
            if (
                children
                and _get_constant_text(stmt) is not None
                and _get_constant_text(children[-1]) is not None
            ):
                stmt = _make_text_node(
                    _get_constant_text(children.pop()) + _get_constant_text(stmt)
                )
            children.append(stmt)
    return Node(node.kind, node.value, tuple(children))


def _get_constant_text(node: Node) -> str | None:
    return (
        str(node.children[0].value)
        if node.kind == "write" and node.children[0].kind == "constant"
        else None
    )


def _make_text_node(text: str) -> Node:
    return Node("write", children=(Node("constant", text),))


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, text)`` tokens. For a block tag, these are its keyword and the rest of the tag."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is never closed in {text!r}.")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield "plain text", text
        tag_content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", tag_content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", tag_content, re.DOTALL).groups()
    yield "the end", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], scope: dict[str, Node], *terminators: str
) -> tuple[Node, tuple[str, str]]:
    """Parse statements up to one of ``terminators``, and return the block and its terminating token."""
    statements = []
    while (token := next(tokens))[0] not in terminators:
        match token:
            case "plain text", text:
                statements.append(_make_text_node(text))
            case "an expression", text:
                statements.append(
                    Node("write", children=(_parse_expression(text, scope),))
                )
            case "if", condition:
                statements.append(_parse_conditional(condition, tokens, scope))
            case "generation", "":
                statements.append(
                    Node(
                        "generation",
                        children=(_parse_block(tokens, scope, "endgeneration")[0],),
                    )
                )
            case unexpected, _:
                raise TemplateError(
                    f"Found {unexpected} while looking for {' or '.join(terminators)}."
                )
    return Node("all", children=tuple(statements)), token


def _parse_conditional(
    condition: str, tokens: Iterator[tuple[str, str]], scope: dict[str, Node]
) -> Node:
    then_branch, (keyword, next_condition) = _parse_block(
        tokens, scope, "elif", "else", "endif"
    )
    if keyword == "elif":
        else_branch = _parse_conditional(next_condition, tokens, scope)
    else:
        else_branch = (
            _parse_block(tokens, scope, "endif")[0]
            if keyword == "else"
            else Node("all")
        )
    return Node(
        "if", children=(_parse_expression(condition, scope), then_branch, else_branch)
    )


def _parse_expression(text: str, scope: dict[str, Node]) -> Node:
    def make_apply_node(operation: object, *operands: ast.expr) -> Node:
        if operation not in OPERATIONS:
            raise TemplateError(
                f"{text!r} uses an operation that templates do not have."
            )
        return Node("apply", OPERATIONS[operation], tuple(map(convert, operands)))

    def convert(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Node("constant", value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in scope:
                return scope[ast.unparse(expr)]
            case ast.IfExp(condition, then_branch, else_branch):
                return Node(
                    "choose",
                    children=tuple(map(convert, (condition, then_branch, else_branch))),
                )
            case ast.BoolOp(ast.And(), operands):
                return reduce(
                    lambda acc, x: Node("choose", children=(x, acc, x)),
                    map(convert, operands[::-1]),
                )
            case ast.BoolOp(ast.Or(), operands):
                return reduce(
                    lambda acc, x: Node("choose", children=(x, x, acc)),
                    map(convert, operands[::-1]),
                )
            case ast.BinOp(left, operation, right) | ast.Compare(
                left, [operation], [right]
            ):
                return make_apply_node(type(operation), left, right)
            case ast.UnaryOp(operation, operand):
                return make_apply_node(type(operation), operand)
            case ast.Tuple(items) | ast.List(items):
                return make_apply_node(ast.Tuple, *items)
            case ast.Call(ast.Name(function_name), [operand], []):
                return make_apply_node(function_name, operand)
        raise TemplateError(f"{ast.unparse(expr)!r} is not available here.")

    try:
        return convert(ast.parse(text and f"({text}\n)", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{text!r} is not an expression.") from error


def _compile_node(node: Node) -> Callable:
    """Compile a node to a closure that takes the turn's fields and, for a statement, also a ``RenderBuffer``."""
    value = node.value
    match node.kind, [_compile_node(child) for child in node.children]:
        case "constant", []:
            return lambda turn: value
        case "field", []:
            return operator.itemgetter(value)
        case "apply", operands:
            return lambda turn: value(*[operand(turn) for operand in operands])
        case "choose" | "if", [condition, then_branch, else_branch]:
            return lambda turn, *args: (
                then_branch if condition(turn) else else_branch
            )(turn, *args)
        case "write", [expression]:

            def render(turn: Mapping, buffer: RenderBuffer) -> None:
                buffer.pieces.append(text := str(expression(turn)))
                buffer.length += len(text)

        case "generation", [body]:

            def render(turn: Mapping, buffer: RenderBuffer) -> None:
                start = buffer.length
                span_index = len(buffer.spans)
                body(turn, buffer)
                buffer.spans[span_index:] = [(start, buffer.length)]

        case _, statements:

            def render(turn: Mapping, buffer: RenderBuffer) -> None:
                for stmt in statements:
                    stmt(turn, buffer)

    return render

"""Chat formatting: a small sandboxed template language, compiled to closures.

A template is text with ``{{ expression }}`` and the blocks ``{% for x in turns %}``,
``{% if expression %}``, ``{% else %}`` and ``{% generation %}``, each closed by
``{% end... %}``.  Expressions know names, the fields of a turn, constants, ``+``,
comparisons, ``and``, ``or``, ``not`` and the functions in ``FUNCTIONS``; anything
else is refused when the template is compiled, so a template can't reach Python.
The text is parsed to a tree, constant parts are folded, and each node becomes a
Python closure that yields pieces of output.  ``generation`` marks the pieces that a
model is trained to produce.

Conversations are rendered turn by turn, so that memory holds one turn, not one
conversation.

Defined results for odd rows: turns are taken in the order of their number, then
role and text, so repeated rows repeat the turn; a null role or text is empty; rows
without a conversation id form one conversation; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns between control strings; the text of assistant turns is to be learnt.
TURN_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ name(turn.role) }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ escape(turn.text) }}{% endgeneration %}"
    "{% else %}{{ escape(turn.text) }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
#: Characters of one conversation that are handed over at a time.
PART_CHARACTERS = 1_000_000

Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]


def escape(text: str) -> str:
    """The text without control strings: every ``<|`` gets a backslash in its middle."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def name(role: str) -> str:
    """A role as one line without control strings."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def role_of(written: str) -> str:
    """What ``name`` was given."""
    return unescape(written).replace("%0A", "\n").replace("%25", "%")


FUNCTIONS = {"escape": escape, "name": name}
COMPARISONS = {ast.Eq: lambda a, b: a == b, ast.NotEq: lambda a, b: a != b, ast.In: lambda a, b: a in b}


def _compile_expression(node: ast.expr) -> tuple[bool, Callable[[dict], object]]:
    """Whether the expression is constant, and a closure that gives its value."""
    if isinstance(node, ast.Constant) and isinstance(node.value, str | int | bool):
        return True, lambda scope: node.value
    if isinstance(node, ast.Name):
        return False, lambda scope: scope[node.id]
    if isinstance(node, ast.Attribute):
        _, of = _compile_expression(node.value)
        return False, lambda scope: of(scope)[node.attr]
    if isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in COMPARISONS:
        parts, test = [node.left, *node.comparators], COMPARISONS[type(node.ops[0])]
        combine = lambda values: test(*values)
    elif isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        parts, combine = [node.left, node.right], lambda values: values[0] + values[1]
    elif isinstance(node, ast.BoolOp):
        parts, combine = node.values, all if isinstance(node.op, ast.And) else any
    elif isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        parts, combine = [node.operand], lambda values: not values[0]
    elif isinstance(node, ast.Call) and isinstance(node.func, ast.Name) and node.func.id in FUNCTIONS and not node.keywords:
        function = FUNCTIONS[node.func.id]
        parts, combine = node.args, lambda values: function(*values)
    else:
        raise ValueError(f"templates can't use {ast.unparse(node)!r}")
    compiled = [_compile_expression(part) for part in parts]
    values = [value for _, value in compiled]
    if all(constant for constant, _ in compiled):
        folded = combine([value({}) for value in values])
        return True, lambda scope: folded
    return False, lambda scope: combine([value(scope) for value in values])


def _text(value: str) -> tuple[str, str]:
    return "text", value


def _parse(tokens: list[str], ends: tuple[str, ...] = ()) -> tuple[list[tuple], str]:
    """A list of nodes up to one of the closing blocks, constants folded, and that block."""
    nodes: list[tuple] = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            constant, value = _compile_expression(ast.parse(token[2:-2].strip(), mode="eval").body)
            nodes.append(_text(str(value({}))) if constant else ("value", value))
        elif not token.startswith("{%"):
            nodes.append(_text(token))
        else:
            kind, _, rest = token[2:-2].strip().partition(" ")
            if kind in ends:
                return _joined(nodes), kind
            if kind == "for":
                variable, _, source = rest.partition(" in ")
                items = _compile_expression(ast.parse(source.strip(), mode="eval").body)[1]
                nodes.append(("for", variable.strip(), items, _parse(tokens, ("endfor",))[0]))
            elif kind == "if":
                constant, test = _compile_expression(ast.parse(rest.strip(), mode="eval").body)
                then, end = _parse(tokens, ("else", "endif"))
                other = _parse(tokens, ("endif",))[0] if end == "else" else []
                nodes += (then if test({}) else other) if constant else [("if", test, then, other)]
            elif kind == "generation":
                nodes.append(("generation", _parse(tokens, ("endgeneration",))[0]))
            else:
                raise ValueError(f"unexpected block {token!r}")
    if ends:
        raise ValueError(f"missing {' or '.join(ends)}")
    return _joined(nodes), ""


def _joined(nodes: list[tuple]) -> list[tuple]:
    """The nodes with neighbouring constant texts made one."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = _text(out[-1][1] + node[1])
        else:
            out.append(node)
    return out


def _closure(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda scope, learnt: iter([(node[1], learnt)])
    if kind == "value":
        return lambda scope, learnt: iter([(str(node[1](scope)), learnt)])
    if kind == "generation":
        inner = _sequence(node[1])
        return lambda scope, learnt: inner(scope, True)
    if kind == "if":
        then, other = _sequence(node[2]), _sequence(node[3])
        return lambda scope, learnt: (then if node[1](scope) else other)(scope, learnt)
    body = _sequence(node[3])
    return lambda scope, learnt: chain.from_iterable(body({**scope, node[1]: item}, learnt) for item in node[2](scope))


def _sequence(nodes: list[tuple]) -> Render:
    parts = [_closure(node) for node in nodes]
    return lambda scope, learnt: chain.from_iterable(part(scope, learnt) for part in parts)


def compile_template(template: str) -> Callable[[Iterator[dict]], Iterator[Piece]]:
    """A function from the turns of a conversation to pieces of text, marked if learnt."""
    render = _sequence(_parse([token for token in re.split(r"({{.*?}}|{%.*?%})", template, flags=re.DOTALL) if token])[0])
    return lambda turns: render({"turns": turns}, False)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def formatted(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """The formatted conversations: ``conv_id``, ``part``, ``text``, ``learnt``.

    A conversation is the ``text`` of its parts in order; most have one part.
    ``learnt`` lists the (begin, end) places of the part's text that a model is
    trained on.
    """
    compile_template(template)  # a wrong template fails here, not in a task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        schema = pa.schema(
            [("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learnt", pa.list_(pa.list_(pa.int64())))]
        )
        ready, waiting = [], 0
        for conv_id, turns in groupby(_rows(batches), itemgetter("conv_id")):
            part, texts, learnt, at = 0, [], [], 0

            def row() -> dict:
                return {"conv_id": conv_id, "part": part, "text": "".join(texts), "learnt": learnt}

            for text, marked in render(turns):
                if marked and text:
                    learnt.append([at, at + len(text)])
                texts.append(text)
                at += len(text)
                if at >= PART_CHARACTERS:
                    yield pa.RecordBatch.from_pylist([*ready, row()], schema)
                    ready, waiting = [], 0
                    part, texts, learnt, at = part + 1, [], [], 0
            ready.append(row())
            waiting += at
            if waiting >= PART_CHARACTERS:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, waiting = [], 0
        yield pa.RecordBatch.from_pylist(ready, schema)

    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, part long, text string, learnt array<array<long>>")


def read_turns(texts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a conversation from the texts of its parts."""
    rest = ""
    for text in texts:
        rest, end = rest + text, 0
        for match in TURN.finditer(rest):
            yield role_of(match[1]), unescape(match[2])
            end = match.end()
        rest = rest[end:]

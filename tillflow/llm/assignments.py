"""Parse assignments in source code and configuration, and resolve references to constants."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
      (?<![\w.-]) -{0,2} ([A-Za-z_][\w.-]*+) ["']? \]?       # name, "name", env["name"], --name
      (?: :[ \t]*+ [A-Za-z_][\w.\[\]]*+ (?=[ \t]++=[ \t]) )?  # a declared type
      [ \t]*+ (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+
    | \#define [ \t]++ (\w++) [ \t]++
    | < ([A-Za-z_][\w.-]*+) > (?=[^<\s]++</)
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      [rbfu]{0,2}
      (?: "{3} (.*?) "{3} | '{3} (.*?) '{3}
        | " ((?:[^"\\\n]|\\.)*+) " | ' ((?:[^'\\\n]|\\.)*+) ' | ` ([^`\n]*+) ` )
    | (?P<bare> (?: \$\{[\w.]++\} | [^\s"'`,;&()\[\]{}<>] )++ ) (?P<call> [(\[] )?
    """,
    re.VERBOSE | re.DOTALL,
)
_OPERATOR = re.compile("[:=]")
_CONCATENATION = re.compile(r"[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.[ \t]++")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")


@dataclass(eq=False)
class Assignment:
    """An assignment's target name, with the literal spans and constant references in its value."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    constants: list["Assignment"] = field(default_factory=list)
    quoted: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, resolving each name to its latest preceding assignment."""
    symbol_table: dict[str, Assignment] = {}
    assignments, position, token_end = [], 0, 0
    while target := _TARGET.search(text, position):
        assignment = Assignment(target[target.lastindex])
        position = target.end()
        # A value inside an already scanned token ends at the next operator, so that
        # ``a=b=c=...`` is not rescanned for each of its names.
        next_operator = _OPERATOR.search(text, position, token_end)
        for operand in _iter_operands(
            text, position, next_operator.start() if next_operator else len(text)
        ):
            token_end = max(token_end, operand.end("bare"))
            if not operand["call"]:
                _add_operand(assignment, operand, symbol_table)
            # Scan string literals too, since connection strings contain their own assignments.
            if not assignment.quoted and not _TARGET.match(text, operand.start()):
                position = operand.end()
        symbol_table[assignment.name] = assignment
        assignments.append(assignment)
    return assignments


def find_highest_weight_targets(
    assignments: list[Assignment], weight_fn: Callable[[str], float]
) -> dict[Assignment, str]:
    """Map each assignment to the highest-weight name its value flows to, directly or indirectly."""
    best_targets = {assignment: assignment.name for assignment in assignments}
    for assignment in reversed(assignments):
        for constant in assignment.constants:
            best_targets[constant] = max(
                best_targets[constant], best_targets[assignment], key=weight_fn
            )
    return best_targets


def _iter_operands(text: str, position: int, stop: int) -> Iterator[re.Match]:
    """Yield the concatenated strings, bare words, names and calls starting at ``position``."""
    while operand := _OPERAND.match(text, position, stop):
        yield operand
        concat_operator = _CONCATENATION.match(text, operand.end())
        if not concat_operator:
            return
        position = concat_operator.end()


def _add_operand(
    assignment: Assignment, operand: re.Match, symbol_table: dict[str, Assignment]
) -> None:
    if operand["bare"] in symbol_table:
        assignment.constants.append(symbol_table[operand["bare"]])
        return
    assignment.quoted |= operand["bare"] is None
    start, end = operand.span(operand.lastindex)
    literal_spans = []
    for placeholder in _INTERPOLATION.finditer(operand.string, start, end):
        constant = symbol_table.get(placeholder[placeholder.lastindex])
        if constant:
            assignment.constants.append(constant)
        if constant or placeholder[1]:
            literal_spans.append((start, placeholder.start()))
            start = placeholder.end()
    assignment.literals += [(a, b) for a, b in (*literal_spans, (start, end)) if a < b]

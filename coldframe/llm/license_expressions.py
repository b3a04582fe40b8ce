"""Parse and evaluate licence expressions like ``mit or (gpl-2.0 with classpath-exception-2.0)``."""

import re
from collections.abc import Callable, Collection, Sequence
from typing import TypeVar

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_IDENTIFIER = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
_TOKEN = re.compile(rf"{_IDENTIFIER.pattern}|\S")

Value = TypeVar("Value")


def parse(line: str) -> list[str] | None:
    """Parse the expression at the start of a line into lower-cased postfix tokens.

    Uses the shunting-yard algorithm. Text after a complete expression, such as a comment
    terminator, is ignored. Returns None if the expression is malformed.
    """
    output, operators = [], []
    expects_operand, previous = True, None
    for match in _TOKEN.finditer(line.lower()):
        token = match[0]
        if expects_operand:
            if token == "(" and previous != "with":
                operators.append(token)
            elif token not in PRECEDENCE and _IDENTIFIER.fullmatch(token):
                output.append(token)
                expects_operand = False
            else:
                return None
        elif token in PRECEDENCE:
            if token == "with" and (previous == ")" or operators[-1:] == ["with"]):
                return None
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        elif token == ")" and "(" in operators:
            output.extend(iter(operators.pop, "("))
        else:
            break
        previous = token
    return None if expects_operand or "(" in operators else output + operators[::-1]


def _evaluate_postfix(
    postfix: Sequence[str],
    operand_fn: Callable[[str, str | None], Value],
    operator_fn: Callable[[str, Value, Value], Value],
) -> Value:
    """Evaluate bottom-up. ``operand_fn`` receives a licence and its exception, if any."""
    stack = []
    for i, token in enumerate(postfix):
        if token == "with":
            stack[-2:] = [operand_fn(postfix[i - 2], postfix[i - 1])]
        elif token in PRECEDENCE:
            stack[-2:] = [operator_fn(token, *stack[-2:])]
        else:
            stack.append(operand_fn(token, None))
    return stack[0]


def licenses(postfix: Sequence[str]) -> set[str]:
    """Return the licence identifiers in an expression, excluding exceptions."""
    return _evaluate_postfix(
        postfix, lambda name, _: {name}, lambda _, left, right: left | right
    )


def is_permitted(postfix: Sequence[str], allowed: Collection[str]) -> bool:
    """Return whether the expression can be satisfied using only allowed licences.

    ``a+`` is also satisfied by ``a``. An exception only grants extra permissions, so ``a with b``
    is permitted if either ``a`` or ``a with b`` is allowed.
    """

    def is_allowed(name: str, exception: str | None) -> bool:
        variants = (name, name.removesuffix("+"))
        return any(
            variant in allowed or f"{variant} with {exception}" in allowed
            for variant in variants
        )

    return _evaluate_postfix(
        postfix, is_allowed, lambda op, a, b: (a and b) if op == "and" else (a or b)
    )


def format_expression(postfix: Sequence[str]) -> str:
    """Format the expression in infix notation with minimal parentheses."""

    def format_operand(name: str, exception: str | None) -> tuple[str, int]:
        return f"{name} with {exception}" if exception else name, PRECEDENCE["with"]

    def format_operation(op: str, *operands: tuple[str, int]) -> tuple[str, int]:
        texts = [
            f"({text})" if precedence < PRECEDENCE[op] else text
            for text, precedence in operands
        ]
        return f" {op} ".join(texts), PRECEDENCE[op]

    return _evaluate_postfix(postfix, format_operand, format_operation)[0]

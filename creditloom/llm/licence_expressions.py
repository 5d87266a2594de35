"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate them to a restriction score."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# A WITH exception waives some of the licence's obligations, so it lowers the score.
EXCEPTION_FACTOR = 0.75


class Expression(NamedTuple):
    """A parsed expression: its tokens in postfix order and its end offset in the source text."""

    postfix: tuple[str, ...]
    end: int

    @property
    def licences(self) -> list[str]:
        """The licence identifiers in the expression, excluding exception identifiers."""
        next_tokens = (*self.postfix[1:], None)
        return [
            token
            for token, next_token in zip(self.postfix, next_tokens)
            if token not in PRECEDENCE and next_token != "with"
        ]


def parse_expression(text: str, start: int = 0) -> Expression | None:
    """Parse the expression at offset ``start`` of lowercase text. Return None if it is missing or malformed.

    Parsing stops at the end of the line, or earlier if a complete expression is followed by a non-operator.
    """
    output, operator_stack, depth = [], [], 0
    position = start
    expects_operand = True
    exception_allowed = False
    while match := TOKEN_PATTERN.match(text, position):
        token = match[1]
        after_with = operator_stack[-1:] == ["with"]
        if expects_operand:
            if token in PRECEDENCE or token == ")" or (token == "(" and after_with):
                return None
            expects_operand = token == "("
            exception_allowed = not after_with
            (operator_stack if expects_operand else output).append(token)
            depth += expects_operand
        elif token in PRECEDENCE:
            if token == "with" and not exception_allowed:
                return None
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, exception_allowed = depth - 1, False
        else:
            break
        position = match.end()
    return (
        None
        if expects_operand or depth
        else Expression((*output, *reversed(operator_stack)), position)
    )


def evaluate_restriction(
    postfix: Sequence[str], get_restriction: Callable[[str], float]
) -> float:
    """Compute the restriction score: OR takes the minimum, AND the maximum, and WITH applies EXCEPTION_FACTOR."""
    stack = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append(get_restriction(token))
            continue
        right, left = stack.pop(), stack.pop()
        stack.append(
            {
                "or": min(left, right),
                "and": max(left, right),
                "with": left * EXCEPTION_FACTOR,
            }[token]
        )
    return stack.pop()

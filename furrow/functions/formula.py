"""Arithmetic over named bands, given as text."""

import ast
import operator
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide

_ALLOWED_CHARS_PATTERN = re.compile(r"[A-Za-z0-9.+\-*/()\s]+")
_LEADING_ZEROS = re.compile(r"(?<![\w.])0+(?=\d)")
_BINARY_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: try_divide,
}


def parse_band_formula(text: str, bands: Mapping[str, Column]) -> Column:
    """Turn a formula of band names, numbers, + - * / and brackets into a column of doubles.

    `bands` maps lower-case band names to their values; the formula may use either case. The result is null where
    a band that it uses is null or a divisor is zero. Any other syntax, or an unknown band, raises `ValueError`.
    """

    def to_column(node: ast.expr) -> Column:
        match node:
            case ast.BinOp(left, operation, right) if (
                type(operation) in _BINARY_OPERATORS
            ):
                return _BINARY_OPERATORS[type(operation)](
                    to_column(left), to_column(right)
                )
            case ast.UnaryOp(ast.USub(), operand):
                return -to_column(operand)
            case ast.UnaryOp(ast.UAdd(), operand):
                return to_column(operand)
            case ast.Constant(number) if type(number) in (int, float):
                return lit(float(number))
            case ast.Name(name) if name.lower() in bands:
                return bands[name.lower()].cast("double")
            case ast.Name(name):
                raise ValueError(f"unknown band {name!r} in formula {text!r}")
        raise ValueError(f"{ast.unparse(node)!r} is not allowed in formula {text!r}")

    if not _ALLOWED_CHARS_PATTERN.fullmatch(text):
        raise ValueError(
            f"formula {text!r} may hold only band names, numbers, + - * / and brackets"
        )
    try:
        tree = ast.parse(_LEADING_ZEROS.sub("", " ".join(text.split())), mode="eval")
    except SyntaxError as error:
        raise ValueError(f"formula {text!r} is malformed") from error
    return to_column(tree.body)

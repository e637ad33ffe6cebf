"""A PySpark warehouse for Brazil's open company registry (CNPJ)."""

from firmlake.session import build_session

__all__ = ["build_session"]
__version__ = "0.1.0"

"""Quoting and escaping of identifiers and string literals in Spark SQL expressions."""


def quoted(name: str) -> str:
    """A column name as an identifier, so that ``Temperature(F)`` or ``a.b`` means that very column."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

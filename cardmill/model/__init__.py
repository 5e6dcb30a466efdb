"""The issuer's declarative data model: table schemas, column constraints, code lists and default dates."""

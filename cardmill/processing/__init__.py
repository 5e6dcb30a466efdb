"""The issuer's business rules, implemented as DataFrame transformations that do not read or publish tables."""

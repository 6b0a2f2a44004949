"""The data model: table schemas, relationships, the reporting calendar and business rules."""

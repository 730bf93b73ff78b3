"""Schema-agnostic DataFrame operators for dimensional loads."""

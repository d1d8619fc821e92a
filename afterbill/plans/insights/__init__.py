"""Management reporting on audit verdicts: rates, trends and financial exposure."""

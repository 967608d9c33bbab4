"""Jobs that repair or rewrite stored dimensions and facts."""

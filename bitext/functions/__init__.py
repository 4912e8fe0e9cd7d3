"""Column -> Column building blocks: cleaning, ids, rules, tokens, draws."""

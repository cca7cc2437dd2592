"""Operations that turn a cleaned corpus into training data for language models."""

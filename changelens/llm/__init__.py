"""Operations for preparing language-model training data: cleaning, deduplication, screening, mixing and search."""

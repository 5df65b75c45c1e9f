"""The price-direction model: labels, training, registry, scoring and evaluation."""

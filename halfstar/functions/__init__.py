"""Reusable column expressions; all run inside the JVM under whole-stage codegen."""

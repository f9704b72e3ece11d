"""Column expressions for wiki markup, page names and line formats. All run inside the JVM."""

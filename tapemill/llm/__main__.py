from tapemill.llm.cli import main

main()

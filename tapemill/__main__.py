from tapemill.cli import main

main()
